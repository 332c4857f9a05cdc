-- uses: delivered_facts, dim_date
select member_casual, is_weekend, hour(started_at) as start_hour, count(*) as trip_count,
       count(*) / sum(count(*)) over (partition by member_casual, is_weekend) as share,
       median(duration_minutes) as median_minutes
from delivered_facts
join dim_date on date_key = start_date_key
where member_casual is not null
group by member_casual, is_weekend, start_hour
