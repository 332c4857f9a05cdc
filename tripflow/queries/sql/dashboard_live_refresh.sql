-- uses: chronic_shortage, stations_empty_now, lowest_availability_now, highest_availability_now
with panels(panel, place, display_name, short_name, amount) as (
    select 'chronic_shortage', place, display_name, short_name, hours_empty from chronic_shortage
    union all select 'stations_empty_now', 1, null, null, empty_stations from stations_empty_now
    union all select 'lowest_availability_now', * exclude (window_start) from lowest_availability_now
    union all select 'highest_availability_now', * exclude (window_start) from highest_availability_now
)
select *, (select window_label from stations_empty_now) as window_label from panels
