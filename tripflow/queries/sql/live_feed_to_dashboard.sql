-- uses: status_publish, station_directory
with windows as (
    select station_id, to_timestamp(last_reported // 300 * 300) as window_start,
           avg(num_bikes_available) as avg_bikes_available
    from status_publish
    where last_reported between 0 and 253402300799
    group by all
)
select station_id as gbfs_station_id, short_name, display_name, window_start, avg_bikes_available
from windows
join station_directory using (station_id)
where window_start = (select max(window_start) from windows)
