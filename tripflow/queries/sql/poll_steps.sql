-- uses: status_readings
with polls as (
    select station_id, fetched_at, num_bikes_available as bikes
    from status_readings
    where station_id is not null and fetched_at is not null and num_bikes_available is not null
    qualify 1 = row_number() over (
        partition by station_id, fetched_at order by published_at, topic_partition, topic_offset
    )
)
select station_id, fetched_at, lag(bikes) over timeline as bikes_before, bikes as bikes_after,
       bikes::bigint - lag(bikes) over timeline as bike_change
from polls
window timeline as (partition by station_id order by fetched_at)
qualify fetched_at - lag(fetched_at) over timeline <= 60
