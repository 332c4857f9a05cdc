-- uses: station_reference_refresh, delivered_facts
with supply as (
    select short_name, hour(timezone('America/New_York', window_start)) as local_hour, count(*) as window_count,
           avg(avg_bikes_available) as mean_bikes, avg((avg_bikes_available = 0)::int) as empty_share
    from availability_history
    join station_reference_refresh on gbfs_station_id = station_id
    where avg_bikes_available is not null and short_name is not null
    group by all
)
select *, (
    select count(*) from delivered_facts where start_station_id = short_name and hour(started_at) = local_hour
) as departures
from supply
