-- uses: delivered_facts
select start_date_key, region, count(*) as trip_count
from delivered_facts
where start_date_key between '2026-05-23' and '2026-05-27'
group by all
