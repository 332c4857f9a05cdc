-- uses: csv_fields
with texts as (
    select file_path, source_month, [
        nullif(fields[list_position(header, name)], '') for name in [
            'ride_id', 'rideable_type', 'started_at', 'ended_at', 'start_station_name', 'start_station_id',
            'end_station_name', 'end_station_id', 'start_lat', 'start_lng', 'end_lat', 'end_lng', 'member_casual'
        ]
    ] as text
    from csv_fields
    where accepted
), typed as (
    select *,
           [try_cast(regexp_extract(t, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$') as timestamp)
            for t in text] as times,
           [try_cast(regexp_extract(t, '^[+-]?[\d.]+$') as double) for t in text] as numbers
    from texts
)
select text[1] as ride_id, text[2] as rideable_type, times[3] as started_at, times[4] as ended_at,
       text[5] as start_station_name, text[6] as start_station_id, text[7] as end_station_name,
       text[8] as end_station_id, numbers[9] as start_lat, numbers[10] as start_lng, numbers[11] as end_lat,
       numbers[12] as end_lng, text[13] as member_casual, file_path as source_file, source_month
from typed
