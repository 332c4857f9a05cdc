-- uses: status_readings
select *, to_timestamp(last_reported // 300 * 300) as window_start,
       to_timestamp(last_reported // 300 * 300 + 300) as window_end,
       to_timestamp(floor(epoch(published_at) / 3600) * 3600) as delivery_hour
from status_readings
where station_id is not null and event_time is not null
