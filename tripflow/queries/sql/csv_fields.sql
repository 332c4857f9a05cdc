with split as (
    select *,
           if(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+'), [
               if(field like '"%', replace(field[2:-2], '""', '"'), field)
               for field in regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
           ], null) as fields
    from trip_csv_lines
    where line_text != ''
)
select file_path, source_month, fields, first_value(fields) over file as header,
       row_number() over file > 1 and len(fields) = len(first_value(fields) over file) as accepted
from split
window file as (partition by file_path order by line_no)
