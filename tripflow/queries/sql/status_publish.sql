with polls as (
    select try_cast(payload as json) as body from status_snapshots
), entries as (
    select unnest(json_extract(body, '$.data.stations[*]')) as entry, (body ->> 'last_updated')::bigint as fetched_at
    from polls
    where json_type(body, 'last_updated') like '%BIGINT'
), fields as (
    select entry ->> 'station_id' as station_id, fetched_at, [
        if(json_type(entry, name) like '%BIGINT', try_cast(entry ->> name as bigint), null)
        for name in ['num_bikes_available', 'num_docks_available', 'is_renting', 'last_reported']
    ] as numbers
    from entries
)
select station_id as msg_key, station_id, try_cast(numbers[1] as int) as num_bikes_available,
       try_cast(numbers[2] as int) as num_docks_available, try_cast(numbers[3] as int) as is_renting,
       numbers[4] as last_reported, fetched_at
from fields
where station_id is not null
