-- uses: message_bodies, status_readings
select topic_partition, topic_offset,
       case
           when msg_value is null then 'no_value'
           when body is null then 'malformed'
           when station_id is null then 'no_station'
           when event_time is null then 'no_event_time'
           when num_bikes_available is null then 'no_bike_count'
       end as reason,
       decode(msg_key) as msg_key, decode(msg_value) as msg_value
from message_bodies
join status_readings using (topic_partition, topic_offset)
where reason is not null
