-- uses: trips_per_day, busiest_start_stations, member_casual_split, duration_histogram
select 'trips_per_day' as panel, trip_date::text as label, trip_count from trips_per_day
union all select 'busiest_start_stations', station_name, trip_count from busiest_start_stations
union all select 'member_casual_split', member_casual, trip_count from member_casual_split
union all select 'duration_histogram', from_minutes || '-' || to_minutes, trip_count from duration_histogram
