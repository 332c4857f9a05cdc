-- uses: silver_trips, dim_station_history
select source_month, ride_id, s.version_no as start_version_no, s.station_name as start_name,
       e.version_no as end_version_no, e.station_name as end_name
from silver_trips
left join dim_station_history as s on s.station_id = start_station_id
    and started_at::date >= s.valid_from and started_at::date < coalesce(s.valid_to, 'infinity')
left join dim_station_history as e on e.station_id = end_station_id
    and ended_at::date >= e.valid_from and ended_at::date < coalesce(e.valid_to, 'infinity')
