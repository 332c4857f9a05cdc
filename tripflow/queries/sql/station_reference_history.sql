-- uses: station_entries
with observed as (
    from station_entries
    qualify snapshot_id = max(snapshot_id) over (partition by gbfs_station_id, fetched_at)
), changes as (
    from observed
    qualify (short_name, station_name, lat, lng) is distinct from
        lag((short_name, station_name, lat, lng)) over (partition by gbfs_station_id order by fetched_at)
)
select gbfs_station_id, row_number() over timeline as version_no, short_name, station_name, lat, lng,
       fetched_at as valid_from, lead(fetched_at) over timeline as valid_to
from changes
window timeline as (partition by gbfs_station_id order by fetched_at)
