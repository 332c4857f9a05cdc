-- uses: delivered_facts
select hour(started_at) as start_hour, count(*) as trip_count from delivered_facts group by all
