with listed as (
    select snapshot_id, fetched_at,
           unnest(json_extract(if(json_valid(payload), payload, null), '$.data.stations[*]')) as entry
    from station_info_snapshots
), entries as (
    select snapshot_id, fetched_at, entry ->> 'station_id' as gbfs_station_id,
           entry ->> 'short_name' as short_name, entry ->> 'name' as station_name,
           (entry ->> 'lat')::double as lat, (entry ->> 'lon')::double as lng
    from listed
)
from entries
qualify count(distinct gbfs_station_id) over (partition by snapshot_id) = count(*) over (partition by snapshot_id)
