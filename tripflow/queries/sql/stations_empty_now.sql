-- uses: empty_stations_timeline
select max(window_start) as window_start,
       coalesce(arg_max(window_label, window_start), 'N/A') as window_label,
       coalesce(arg_max(empty_stations, window_start), 0) as empty_stations
from empty_stations_timeline
