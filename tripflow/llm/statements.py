"""DuckDB SQL reference implementations of selected corpus queries, used by the tests to validate results."""

BENCHMARK_CONTAMINATION_SQL = r"""
with docs as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from documents
), items as (
    select item_id::varchar as item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words, least(len(words), 10) as width
    from benchmark
), windows as (
    select item_id,
        unnest([array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)]) as run
    from items where width > 0
), runs as (
    select doc_id, width, unnest(range(1, len(words) - width + 2)) as place,
        unnest([array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)]) as run
    from docs, (select distinct width from items where width > 0)
), hits as (
    select doc_id, count(distinct word) as n_hit, count(distinct item_id) as n_items,
        string_agg(distinct item_id, ',' order by item_id) as item_ids
    from (select doc_id, item_id, unnest(range(place, place + width)) as word from runs join windows using (run))
    group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(item_ids, '')) as items_sha256, hits.n_hit is not null as contaminated
from docs left join hits using (doc_id)
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
with pages as (
    select distinct source, text from documents where text is not null
), page_lines as (
    select source, count(*) over (partition by source) as total,
        list_distinct([trim(line, ' ' || chr(9) || chr(13)) for line in string_split(text, chr(10))]) as lines
    from pages
), frequent as (
    select source, line
    from (select source, total, unnest(lines) as line from page_lines)
    where line != ''
    group by source, total, line
    having count(*) >= 5 and count(*) / total > 0.02
), split as (
    select doc_id, documents.source, text, string_split(text, chr(10)) as lines, coalesce(template, []) as template
    from documents
    left join (select source, list(line) as template from frequent group by source) as sites
        on documents.source is not distinct from sites.source
), cleaned as (
    select *, [line for line in lines if not list_contains(template, trim(line, ' ' || chr(9) || chr(13)))] as kept
    from split
)
select doc_id, source, if(text is null, null, coalesce(array_to_string(kept, chr(10)), '')) as text,
    coalesce(len(lines), 0) as n_lines, coalesce(len(lines) - len(kept), 0) as n_dropped
from cleaned
"""

DUPLICATE_GROUPS_SQL = r"""
with recursive docs as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents
), sets as (
    select doc_id,
        if(len(words) < 2, words, list_distinct([words[i] || ' ' || words[i + 1] for i in range(1, len(words))]))
            as shingles
    from docs
), members as (
    select doc_id, len(shingles) as size, unnest(shingles) as shingle from sets
), links as (
    select a.doc_id as src, b.doc_id as dst
    from members as a join members as b using (shingle)
    group by a.doc_id, b.doc_id, a.size, b.size
    having 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached (doc_id, other) as (
    select doc_id, doc_id from sets
    union
    select doc_id, dst from reached join links on other = src
)
select doc_id, len(shingles) as n_shingles, component_id, doc_id = component_id as kept
from sets join (select doc_id, min(other) as component_id from reached group by doc_id) using (doc_id)
"""
