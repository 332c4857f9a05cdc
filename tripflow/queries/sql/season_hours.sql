-- uses: delivered_facts
select r.region, slot::date as trip_date, hour(slot) as hour, count(started_at) as trips
from (values ('jc'), ('nyc')) as r(region)
join range(timestamp '2026-05-01', timestamp '2026-12-01', interval 1 hour) as slots(slot) on true
left join delivered_facts as f on f.region = r.region and date_trunc('hour', started_at) = slot
group by all
