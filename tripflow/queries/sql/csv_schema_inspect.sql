-- uses: csv_fields
with headers as (
    select distinct file_path, header, [
        'ride_id', 'rideable_type', 'started_at', 'ended_at', 'start_station_name', 'start_station_id',
        'end_station_name', 'end_station_id', 'start_lat', 'start_lng', 'end_lat', 'end_lng', 'member_casual'
    ] as expected
    from csv_fields
), names as (
    select *, unnest(list_distinct(list_concat(header, expected))) as column_name from headers
), cells as (
    select n.file_path, column_name, list_contains(expected, column_name) as is_expected,
           list_position(n.header, column_name)::bigint as column_position,
           nullif(fields[column_position], '') as cell
    from names as n
    left join csv_fields as f on f.file_path = n.file_path and accepted
)
select file_path, column_name,
       case when column_position is null then 'missing' when is_expected then 'expected' else 'extra' end as status,
       column_position,
       case
           when column_position is null then null
           when count(cell) = 0 or column_name in ('start_station_id', 'end_station_id') then 'string'
           when bool_and(regexp_full_match(cell, '-?\d{1,18}')) then 'bigint'
           when bool_and(regexp_full_match(cell, '-?\d{1,18}(\.\d+)?')) then 'double'
           when bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?'))
               and count(try_cast(cell as timestamp)) = count(cell) then 'timestamp'
           else 'string'
       end as column_type,
       count(cell) as filled_count
from cells
group by file_path, column_name, is_expected, column_position
