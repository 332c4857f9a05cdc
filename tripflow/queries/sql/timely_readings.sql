-- uses: windowed_readings
with watermarks as (
    select delivery_hour, max(max(event_time)) over (
        order by delivery_hour rows between unbounded preceding and 1 preceding
    ) - interval 10 minute as watermark
    from windowed_readings
    group by delivery_hour
)
from windowed_readings join watermarks using (delivery_hour)
where watermark is null or window_end > watermark
