-- uses: silver_trips
with walls as (
    select unnest([started_at, ended_at]) as wall from silver_trips
), offsets as (
    select distinct wall,
           timezone('UTC', wall + interval 4 hour) as summer, timezone('UTC', wall + interval 5 hour) as winter
    from walls
), instants as (
    select wall, if(timezone('America/New_York', summer) = wall, summer, winter) as utc,
           (timezone('America/New_York', summer) = wall) = (timezone('America/New_York', winter) = wall) as doubtful
    from offsets
)
select source_month, ride_id, s.utc as started_utc, e.utc as ended_utc, s.doubtful or e.doubtful as clock_doubtful,
       (epoch_us(e.utc) - epoch_us(s.utc)) / 1e6 as elapsed_seconds
from silver_trips
join instants as s on s.wall = started_at
join instants as e on e.wall = ended_at
