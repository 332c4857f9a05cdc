-- uses: dim_station_merge
select station_id, station_name, lat, lng from dim_station_merge
