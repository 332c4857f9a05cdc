-- uses: delivered_facts
with events(region, moment, change) as (
    select region, started_at, 1 from delivered_facts
    union all
    select region, ended_at, -1 from delivered_facts
    union all
    select region, unnest(generate_series(start_date_key, end_date_key, interval 1 day)), 0 from delivered_facts
), levels as (
    select region, moment, sum(change) over (partition by region order by moment)::bigint as trips from events
)
select region, moment::date as usage_date, max(trips) as peak_trips,
       first(moment order by trips desc, moment) as peak_at
from levels
where trips > 0
group by all
