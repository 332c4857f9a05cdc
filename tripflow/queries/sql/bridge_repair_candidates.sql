-- uses: dim_station, located_stations, station_entries
with feed as (
    from station_entries
    qualify 1 = row_number() over (partition by gbfs_station_id order by fetched_at desc, snapshot_id desc)
        and short_name is not null
), candidates as (
    select station_id, 'same_number' as evidence, 0 as metres, gbfs_station_id, short_name
    from dim_station
    join feed on if(contains(station_id, '.'), regexp_replace(station_id, '\.?0+$', ''), station_id)
               = if(contains(short_name, '.'), regexp_replace(short_name, '\.?0+$', ''), short_name)
    union all
    select station_id, 'same_place', 2 * 6371000 * asin(sqrt(
        sin(radians(f.lat - s.lat) / 2) ^ 2
        + cos(radians(f.lat)) * cos(radians(s.lat)) * sin(radians(f.lng - s.lng) / 2) ^ 2
    )) as metres, gbfs_station_id, short_name
    from located_stations as s
    join feed as f on abs(f.lat - s.lat) < 0.001
    where metres <= 50 and abs(f.lat) <= 90 and abs(f.lng) <= 180 and 0 not in (f.lat, f.lng)
)
select station_id, station_name, evidence, gbfs_station_id, short_name
from dim_station
left join candidates using (station_id)
where station_id not in (select short_name from feed)
qualify 1 = row_number() over (partition by station_id order by evidence, metres, gbfs_station_id)
