-- uses: delivered_facts
with taken as (
    select *
    from delivered_facts as f
    where trip_month > (
        select coalesce(max(trip_month), '') from delivered_facts where source_month < f.source_month
    )
)
select * exclude (source_month)
from taken as t
where not exists (from taken where ride_id = t.ride_id and source_month > t.source_month)
