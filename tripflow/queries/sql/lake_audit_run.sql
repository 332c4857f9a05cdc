-- uses: gold_month_coverage, bridge_match_rate
select 'hour_day_pivot' as audit, start_date_key::varchar as subject, strftime(started_at, '%H') as detail,
       count(*) as amount
from fact_trips_incremental where start_date_key between '2026-05-23' and '2026-05-25' group by all
union all
select 'day_region_split', start_date_key::varchar, region, count(*)
from fact_trips_incremental where start_date_key between '2026-05-23' and '2026-05-27' group by all
union all
select 'silver_month_coverage', trip_month, region, trip_count from silver_month_coverage
union all
select 'gold_month_coverage', year_month, region, trip_count from gold_month_coverage
union all
select 'station_id_samples', 'live', 'sampled_ids', least(10, count(distinct station_id)) from availability_history
union all
select 'station_id_samples', 'batch', 'sampled_ids', least(10, batch_stations) from bridge_match_rate
union all
select 'bridge_match_rate', 'batch', unnest(['batch_stations', 'direct_matches', 'bridged_matches']),
       unnest([batch_stations, direct_matches, bridged_matches])
from bridge_match_rate
