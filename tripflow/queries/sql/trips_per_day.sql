-- uses: delivered_facts, dim_date
select date_key as trip_date, count(ride_id) as trip_count
from delivered_facts
join dim_date on date_key = start_date_key
group by date_key
