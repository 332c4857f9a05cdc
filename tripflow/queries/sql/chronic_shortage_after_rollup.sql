-- uses: chronic_shortage, availability_daily_rollup
with summarised as (
    select display_name, short_name, sum(empty_windows)::bigint as windows
    from availability_daily_rollup
    join station_directory using (station_id)
    group by all
)
select place, c.display_name, c.short_name, coalesce(windows, 0) as summarised_empty,
       empty_windows - summarised_empty as stored_empty, empty_windows, hours_empty
from chronic_shortage as c
left join summarised as s
    on c.display_name is not distinct from s.display_name and c.short_name is not distinct from s.short_name
