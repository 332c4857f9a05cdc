-- uses: silver_trips
select ride_id, started_at::date as start_date_key, ended_at::date as end_date_key, started_at, ended_at,
       start_station_id, end_station_id, rideable_type, member_casual, region, trip_month,
       date_diff('minute', started_at, ended_at) as duration_minutes, source_month
from silver_trips
