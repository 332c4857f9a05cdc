-- uses: windowed_readings
with accepted as (
    select station_id, event_time, num_bikes_available as bikes
    from windowed_readings
    where num_bikes_available >= 0
    qualify (event_time <= max(event_time) over (
        partition by station_id order by published_at, topic_partition, topic_offset
        rows between unbounded preceding and 1 preceding
    )) is not true
), flips as (
    from accepted
    qualify (bikes = 0) != lag(bikes = 0, 1, false) over (partition by station_id order by event_time)
)
select station_id, event_time as opened_at, lead(event_time) over timeline as closed_at,
       lead(bikes) over timeline as bikes_at_close
from flips
window timeline as (partition by station_id order by event_time)
qualify bikes = 0
