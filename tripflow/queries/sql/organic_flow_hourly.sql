-- uses: poll_steps
select station_id, to_timestamp(floor(fetched_at / 3600) * 3600) as hour_start, count(*) as step_count,
       sum(if(bike_change between -4 and -1, -bike_change, 0))::bigint as pickups,
       sum(if(bike_change between 1 and 4, bike_change, 0))::bigint as dropoffs,
       sum(if(bike_change <= -5, -bike_change, 0))::bigint as truck_removed,
       sum(if(bike_change >= 5, bike_change, 0))::bigint as truck_added
from poll_steps
group by all
