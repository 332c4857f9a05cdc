-- uses: delivered_facts
with events(station_id, moment, change) as (
    select start_station_id, started_at, -1 from delivered_facts
    union all
    select end_station_id, ended_at, 1 from delivered_facts
), balances as (
    select *, sum(change) over (partition by station_id, moment::date order by moment) as balance
    from events
    where station_id is not null
)
select station_id, moment::date as flow_date, count(*) filter (change < 0) as departures,
       count(*) filter (change > 0) as arrivals, sum(change)::bigint as net_flow,
       greatest(-min(balance), 0)::bigint as bikes_needed
from balances
group by all
