-- uses: windowed_readings
with copies as (
    select *, (last_reported // 60 - unnest(range(5))) * 60 as opens from windowed_readings
)
select station_id, to_timestamp(opens) as window_start, to_timestamp(opens + 300) as window_end,
       avg(num_bikes_available) as avg_bikes_available, avg(num_docks_available) as avg_docks_available,
       avg((is_renting = 1)::int) as renting_share, count(*) as readings
from copies
group by station_id, opens
