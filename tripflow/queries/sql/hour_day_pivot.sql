-- uses: delivered_facts
select hour(started_at) as start_hour,
       nullif(count(*) filter (start_date_key = '2026-05-23'), 0) as trips_2026_05_23,
       nullif(count(*) filter (start_date_key = '2026-05-24'), 0) as trips_2026_05_24,
       nullif(count(*) filter (start_date_key = '2026-05-25'), 0) as trips_2026_05_25
from delivered_facts
where start_date_key between '2026-05-23' and '2026-05-25'
group by all
