-- uses: status_readings
with counted as (
    select *, if(station_id is not null and event_time is not null, num_bikes_available, null) as bikes
    from status_readings
)
select topic_partition, min(topic_offset) as first_offset, max(topic_offset) as last_offset,
       count(*) as message_count, count(bikes) as usable_count, coalesce(sum(bikes), 0)::bigint as bike_sum
from counted
group by all
