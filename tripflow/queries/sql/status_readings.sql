-- uses: message_bodies
with fields as (
    select *, [
        if(json_type(body, name) like '%BIGINT', try_cast(body ->> name as bigint), null)
        for name in ['num_bikes_available', 'num_docks_available', 'is_renting', 'last_reported', 'fetched_at']
    ] as numbers
    from message_bodies
)
select topic_partition, topic_offset, published_at,
       if(json_type(body, 'station_id') in ('BOOLEAN', 'OBJECT', 'ARRAY'), null, body ->> 'station_id') as station_id,
       try_cast(numbers[1] as int) as num_bikes_available, try_cast(numbers[2] as int) as num_docks_available,
       try_cast(numbers[3] as int) as is_renting, numbers[4] as last_reported, numbers[5] as fetched_at,
       to_timestamp(if(numbers[4] between 0 and 253402300799, numbers[4], null)) as event_time
from fields
