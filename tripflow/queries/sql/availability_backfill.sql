-- uses: rolling_availability_stream
select station_id, window_start, coalesce(c.window_end, h.window_end) as window_end,
       if(c.window_end is null, h.avg_bikes_available, c.avg_bikes_available) as avg_bikes_available,
       case when c.window_end is null then 'kept' when h.window_end is null then 'inserted' else 'replaced' end
           as outcome,
       if(c.window_end is null, null, h.avg_bikes_available) as previous_avg
from rolling_availability_stream as c
full join availability_history as h using (station_id, window_start)
