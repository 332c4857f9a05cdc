-- uses: fact_trips_incremental, silver_month_coverage
with loaded as (select region, trip_month, count(*) as trips from fact_trips_incremental group by all)
select region, trip_month as year_month, coalesce(trips, 0) as trip_count, s.trip_count as silver_count,
       s.trip_count - coalesce(trips, 0) as missing_count
from silver_month_coverage as s
left join loaded using (region, trip_month)
