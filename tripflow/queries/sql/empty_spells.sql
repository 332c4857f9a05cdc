with marked as (
    select *, (
        lag(avg_bikes_available) over timeline = 0
        and lag(window_start) over timeline = window_start - interval 5 minute
    ) is not true as opens
    from availability_history
    window timeline as (partition by station_id order by window_start)
), numbered as (
    select *, sum(opens::int) over (partition by station_id order by window_start) as spell
    from marked
    where avg_bikes_available = 0
), spells as (
    select station_id, min(window_start) as spell_start, arg_max(window_end, window_start) as spell_end,
           count(*) as window_count, max(window_start) + interval 5 minute as window_start
    from numbered
    group by station_id, spell
)
select station_id, spell_start, spell_end, window_count, avg_bikes_available as bikes_after
from spells
left join availability_history using (station_id, window_start)
