-- uses: station_sightings
select station_id,
       any_value(station_name order by seen_at desc, station_name desc) as station_name,
       any_value(lat order by seen_at desc, lat desc) as lat,
       any_value(lng order by seen_at desc, lng desc) as lng,
       min(seen_at) as first_seen,
       max(seen_at) as last_seen
from station_sightings
group by station_id
