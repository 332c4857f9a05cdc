-- uses: kept_bronze_rows
select * exclude (source_file, source_month),
       if(contains(source_file, 'JC'), 'jc', 'nyc') as region,
       strftime(started_at, '%Y%m') as trip_month,
       source_month
from kept_bronze_rows
