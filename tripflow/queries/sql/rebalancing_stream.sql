-- uses: status_readings
with accepted as (
    select station_id, fetched_at, num_bikes_available as bikes
    from status_readings
    where station_id is not null and fetched_at is not null and num_bikes_available is not null
    qualify (fetched_at <= max(fetched_at) over (
        partition by station_id order by published_at, topic_partition, topic_offset
        rows between unbounded preceding and 1 preceding
    )) is not true
)
select station_id, fetched_at, lag(bikes) over timeline as bikes_before, bikes as bikes_after,
       bikes::bigint - lag(bikes) over timeline as bike_change
from accepted
window timeline as (partition by station_id order by fetched_at)
qualify fetched_at - lag(fetched_at) over timeline <= 60 and abs(bike_change) >= 5
