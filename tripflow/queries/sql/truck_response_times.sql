-- uses: empty_spells
with waits as (
    select *, (
        select (epoch_us(min(arrived_at)) - epoch_us(spell_start)) / 60e6
        from truck_stops as t
        where t.station_id = s.station_id and bikes_moved > 0 and bikes_after > 0
          and arrived_at >= spell_start and arrived_at < spell_end + interval 5 minutes
    ) as wait
    from empty_spells as s
)
select station_id, count(*) as spell_count, count(wait) as truck_refills,
       count(*) filter (bikes_after > 0 and wait is null) as other_refills,
       count(*) filter (bikes_after is null or bikes_after <= 0) as unresolved_spells,
       avg(wait) as mean_wait_minutes, max(wait) as max_wait_minutes
from waits
group by station_id
