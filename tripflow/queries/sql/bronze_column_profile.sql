with texts as (
    select if(contains(source_file, 'JC'), 'jc', 'nyc') as region, columns(*)::text from trips_bronze
), cells as (
    from texts unpivot include nulls (cell for column_name in (columns(* exclude (region))))
)
select region, column_name, column_index::bigint as column_position,
       case data_type when 'DOUBLE' then 'double' when 'TIMESTAMP' then 'timestamp_ntz' else 'string' end
           as column_type,
       count(*) as row_count, count(*) - count(cell) as null_count, count(distinct cell) as distinct_count
from cells
join duckdb_columns() using (column_name)
where table_name = 'trips_bronze'
group by all
