-- uses: silver_trips
select region, trip_month, count(*) as trip_count,
       count(*) filter (source_month > trip_month) as delivered_later,
       count(*) filter (source_month < trip_month) as delivered_earlier
from silver_trips
group by all
