-- uses: delivered_facts
select from_minutes, from_minutes + 1 as to_minutes, count(duration_minutes) as trip_count
from range(1, 80, 2) as bins(from_minutes)
left join delivered_facts on duration_minutes between from_minutes and from_minutes + 1
group by from_minutes
