-- uses: station_entries
select gbfs_station_id, short_name, station_name, fetched_at as last_refreshed
from station_entries
qualify 1 = row_number() over (partition by gbfs_station_id order by fetched_at desc, snapshot_id desc)
