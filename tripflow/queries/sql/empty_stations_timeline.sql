with windows as (
    select *, timezone('America/New_York', window_start) as wall, timezone('UTC', window_start) as utc
    from availability_history
)
select window_start,
       strftime(wall, '%Y-%m-%d %I:%M:%S %p ') || if(utc - wall = interval 4 hour, 'EDT', 'EST') as window_label,
       count(*) as stations,
       count(*) filter (avg_bikes_available = 0) as empty_stations,
       count(*) filter (avg_bikes_available = 0) / nullif(count(avg_bikes_available), 0) as empty_share
from windows
group by all
