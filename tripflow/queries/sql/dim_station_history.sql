-- uses: station_sightings
with days as (
    select station_id, seen_at::date as valid_from, station_name, lat, lng
    from station_sightings
    where station_name is not null and lat is not null and lng is not null
    group by station_id, valid_from, station_name, lat, lng
    qualify 1 = row_number() over (
        partition by station_id, valid_from order by count(*) desc, station_name desc, lat desc, lng desc
    )
), changes as (
    from days
    qualify (station_name, lat, lng)
        is distinct from lag((station_name, lat, lng)) over (partition by station_id order by valid_from)
)
select station_id, row_number() over timeline as version_no, station_name, lat, lng, valid_from,
       lead(valid_from) over timeline as valid_to
from changes
window timeline as (partition by station_id order by valid_from)
