-- uses: availability_backfill
select station_id, count(*) as window_count, count(*) filter (avg_bikes_available = 0) as empty_windows,
       round_even(empty_windows * 50 / 60, 0) / 10 as hours_empty
from availability_backfill
group by station_id
