-- uses: season_hours
with marked as (
    select *, count(*) filter (trips > 0) over (partition by region, trip_date order by hour) as run
    from season_hours
), gaps as (
    select region, trip_date, count(*) as length, min(hour) as gap_start_hour
    from marked
    where trips = 0
    group by region, trip_date, run
    qualify 1 = row_number() over (partition by region, trip_date order by length desc, gap_start_hour)
)
select region, trip_date, sum(trips)::bigint as trip_count, count(*) filter (trips = 0) as missing_hours,
       coalesce(length, 0) as longest_gap_hours, gap_start_hour
from season_hours
left join gaps using (region, trip_date)
group by all
