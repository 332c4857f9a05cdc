-- uses: delivered_facts, dim_station
with routes as (
    select region, trip_month, start_station_id, end_station_id, s.station_name as start_name,
           e.station_name as end_name, count(*) as trip_count, avg(duration_minutes) as mean_minutes
    from delivered_facts
    join dim_station as s on s.station_id = start_station_id
    join dim_station as e on e.station_id = end_station_id
    group by all
)
select region, trip_month,
       row_number() over (
           partition by region, trip_month order by trip_count desc, start_station_id, end_station_id
       ) as place,
       * exclude (region, trip_month)
from routes
qualify place <= 10
