-- uses: delivered_facts
select * exclude (source_month)
from delivered_facts
where ride_id is not null
qualify source_month = max(source_month) over (partition by ride_id)
