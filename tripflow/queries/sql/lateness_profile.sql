-- uses: windowed_readings
with timed as (
    select window_end, max(event_time) over (
        order by epoch_us(published_at) // 30000000 range between unbounded preceding and 1 preceding
    ) as reached
    from windowed_readings
)
select allowed_minutes, count(*) as readings,
       count(*) filter (window_end <= reached - to_minutes(allowed_minutes)) as dropped_readings,
       dropped_readings / readings as dropped_share
from (select *, unnest([0, 5, 10, 15, 30, 60])::bigint as allowed_minutes from timed)
group by allowed_minutes
