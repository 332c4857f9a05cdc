-- uses: delivered_facts
select member_casual, count(ride_id) as trip_count,
       count(ride_id) / nullif(sum(count(ride_id)) over (), 0) as share
from delivered_facts
where member_casual is not null
group by member_casual
