-- uses: silver_trips, delivered_facts, dim_station, dim_date
with nodes(node_name, node_kind, row_count) as (
    select 'stg_trips', 'model', count(*) from silver_trips
    union all select 'fact_trips', 'model', count(*) from delivered_facts
    union all select 'dim_station', 'model', count(*) from dim_station
    union all select 'dim_date', 'model', count(*) from dim_date
    union all select 'unique_dim_station_station_id', 'test', count(*)
        from (select 1 from dim_station group by station_id having count(station_id) > 1)
    union all select 'unique_fact_trips_ride_id', 'test', count(*)
        from (select 1 from delivered_facts group by ride_id having count(ride_id) > 1)
    union all select 'not_null_dim_station_station_id', 'test', count(*)
        from dim_station where station_id is null
    union all select 'not_null_fact_trips_ride_id', 'test', count(*)
        from delivered_facts where ride_id is null
    union all select 'relationships_fact_trips_start_station_id', 'test', count(start_station_id)
        from delivered_facts anti join dim_station on station_id = start_station_id
    union all select 'relationships_fact_trips_end_station_id', 'test', count(end_station_id)
        from delivered_facts anti join dim_station on station_id = end_station_id
)
select *, node_kind = 'model' or row_count = 0 as passed from nodes
