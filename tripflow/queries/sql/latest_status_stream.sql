-- uses: windowed_readings, station_reference_refresh
select station_id, event_time, num_bikes_available, num_docks_available, is_renting, short_name, station_name
from windowed_readings
left join station_reference_refresh on gbfs_station_id = station_id
qualify 1 = row_number() over (
    partition by station_id order by event_time desc, published_at desc, topic_partition desc, topic_offset desc
)
