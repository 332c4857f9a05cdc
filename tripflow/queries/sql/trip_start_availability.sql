-- uses: silver_trips, trips_on_utc_clock, station_reference_refresh
select t.source_month, t.ride_id, started_utc, gbfs_station_id, window_start, avg_bikes_available
from silver_trips as t
join trips_on_utc_clock as c on c.source_month = t.source_month and c.ride_id is not distinct from t.ride_id
join station_reference_refresh on short_name = start_station_id
join availability_history on station_id = gbfs_station_id
where avg_bikes_available is not null
  and epoch_us(started_utc) - epoch_us(window_end) between 0 and 1800000000
qualify 1 = row_number() over (partition by t.source_month, t.ride_id order by window_start desc, gbfs_station_id)
