-- uses: kept_bronze_rows
with kept as (select source_month, source_file, count(*) as kept from kept_bronze_rows group by all)
select source_month, source_file, count(*) as bronze_rows,
       count(*) filter (started_at is null or ended_at is null) as missing_time,
       count(*) filter (ended_at <= started_at) as bad_duration,
       count(*) filter (ended_at > started_at) - coalesce(kept, 0) as duplicate_rows,
       coalesce(kept, 0) as silver_rows
from trips_bronze
left join kept using (source_month, source_file)
group by source_month, source_file, kept
