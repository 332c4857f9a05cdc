-- uses: located_windows
select floor(lat * 100)::bigint as cell_lat, floor(lng * 100)::bigint as cell_lng,
       count(distinct station_id) as stations, count(*) as window_count,
       count(*) filter (avg_bikes_available = 0) as empty_windows,
       count(*) filter (avg_bikes_available = 0) / count(*) as empty_share,
       count(*) filter (avg_bikes_available = 0 and is_newest) as empty_now
from located_windows
where avg_bikes_available is not null
group by all
