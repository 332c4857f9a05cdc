-- uses: silver_trips
with trips as (
    select *, 2 * 6371 * asin(sqrt(
        sin(radians(end_lat - start_lat) / 2) ^ 2
        + cos(radians(start_lat)) * cos(radians(end_lat)) * sin(radians(end_lng - start_lng) / 2) ^ 2
    )) as km
    from silver_trips
    where abs(start_lat) <= 90 and abs(end_lat) <= 90 and abs(start_lng) <= 180 and abs(end_lng) <= 180
      and 0 not in (start_lat, start_lng, end_lat, end_lng)
)
select region, rideable_type, member_casual, count(*) as trip_count, sum(km) as total_km, avg(km) as mean_km,
       sum(km) / sum(date_diff('microsecond', started_at, ended_at) / 3600e6) as speed_kmh
from trips
group by all
