-- uses: windowed_readings
with first_run as (
    from windowed_readings where published_at < '2026-11-03 00:00:00+00'
), computed as (
    select station_id, window_start, window_end, avg(num_bikes_available) as avg_bikes_available
    from windowed_readings
    where published_at < '2026-11-03 00:00:00+00'
       or (window_end <= (select max(event_time) - interval 10 minute from first_run)) is not true
    group by all
)
from computed
union all
from availability_history anti join computed using (station_id, window_start)
