-- uses: delivered_facts
select * exclude (source_month) from delivered_facts
