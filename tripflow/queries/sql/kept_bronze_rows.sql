select *
from trips_bronze
where ended_at > started_at
qualify 1 = row_number() over (
    partition by source_month, ride_id
    order by started_at, rideable_type, ended_at, start_station_name, start_station_id,
             end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng,
             member_casual, source_file
)
