-- uses: season_hours
with days as (
    select region, trip_date, sum(trips)::bigint as trip_count from season_hours group by all
), compared as (
    select d.region, d.trip_date, d.trip_count, median(other.trip_count) as usual_count
    from days as d
    join days as other on other.region = d.region and abs(other.trip_date - d.trip_date) in (7, 14, 21, 28)
    group by all
)
select *, trip_count < usual_count / 2 as is_dip,
       bool_and(trip_count < usual_count / 2) over (partition by trip_date) as both_regions
from compared
