-- uses: station_sightings, located_stations
with strays as (
    select station_id, s.lat, s.lng, 2 * 6371000 * asin(sqrt(
        sin(radians(s.lat - home.lat) / 2) ^ 2
        + cos(radians(s.lat)) * cos(radians(home.lat)) * sin(radians(s.lng - home.lng) / 2) ^ 2
    )) as metres
    from station_sightings as s
    join located_stations as home using (station_id)
    where abs(s.lat) <= 90 and abs(s.lng) <= 180 and 0 not in (s.lat, s.lng)
)
select station_id, count(*) as sightings, count(distinct (lat, lng)) as distinct_positions,
       avg(metres) as mean_distance_m, max(metres) as max_distance_m
from strays
group by station_id
