-- uses: empty_spells
select hour(timezone('America/New_York', spell_start)) as local_hour, count(*) as spells,
       count(*) filter (bikes_after > 0) as refilled_spells,
       median(window_count * 5) filter (bikes_after > 0) as median_minutes,
       max(window_count * 5) filter (bikes_after > 0) as longest_minutes
from empty_spells
group by all
