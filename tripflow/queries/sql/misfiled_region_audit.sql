with starts as (
    select *, if(contains(source_file, 'JC'), 'jc', 'nyc') as region,
           if(avg(contains(source_file, 'JC')::int) over (partition by start_station_id) >= 0.5, 'jc', 'nyc') as home
    from trips_bronze
    where start_station_id is not null
)
select source_month, source_file, region, count(*) as station_trips,
       count(*) filter (home != region) as foreign_trips, 2 * foreign_trips > station_trips as is_misfiled
from starts
group by source_month, source_file, region
