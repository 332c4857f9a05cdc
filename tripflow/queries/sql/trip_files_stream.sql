-- uses: delivered_facts
select region, start_date_key as trip_date, count(*) as trip_count,
       sum(duration_minutes)::bigint as total_minutes
from delivered_facts
group by all
