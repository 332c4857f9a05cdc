-- uses: status_readings
with timed as (
    select *, fetched_at - lag(fetched_at) over (partition by station_id order by fetched_at) as gap
    from status_readings
    where station_id is not null and last_reported is not null and fetched_at is not null
)
select station_id, count(*) as message_count, count(distinct fetched_at) as poll_count,
       count(distinct last_reported) as report_count, max(fetched_at - last_reported) as max_age_seconds,
       count(*) filter (fetched_at - last_reported > 600) as stale_messages,
       nullif(max(gap), 0) as longest_gap_seconds
from timed
group by all
