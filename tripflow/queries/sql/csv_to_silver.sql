-- uses: csv_union_by_name
select * exclude (source_file, source_month),
       if(contains(source_file, 'JC'), 'jc', 'nyc') as region,
       strftime(started_at, '%Y%m') as trip_month,
       source_month
from csv_union_by_name
where ended_at > started_at
qualify 1 = row_number() over (
    partition by source_month, ride_id
    order by started_at, rideable_type, ended_at, start_station_name, start_station_id,
             end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng,
             member_casual, source_file
)
