import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    make_random_text,
    with_extra_columns,
)
from tripflow.llm.boilerplate import drop_boilerplate_lines, url_host


def brute_force_drop_boilerplate(rows, ratio, min_pages):
    pages = {(host, text) for _, text, host in rows if text is not None}
    page_counts = Counter(host for host, _ in pages)
    line_counts = Counter(
        (host, line)
        for host, text in pages
        for line in {x.strip(" \t\r") for x in text.split("\n")}
    )
    boilerplate = {
        key
        for key, n in line_counts.items()
        if key[1] and n >= min_pages and n / page_counts[key[0]] > ratio
    }
    for doc_id, text, host in rows:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line for line in lines if (host, line.strip(" \t\r")) not in boilerplate
        ]
        yield doc_id, text and "\n".join(content_lines), len(lines), len(lines) - len(
            content_lines
        )


@pytest.mark.parametrize("large", [False, True])
def test_matches_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(0)
    common_lines = ["Home", " Home\r", "Imprint", "", "  ", "Rare"]
    texts = (
        "\n".join(
            [
                *rng.choices(common_lines, [9, 3, 4, 3, 1, 0.3], k=3),
                make_random_text(n, 4),
            ]
        )
        for n in range(300)
    )
    rows = [
        (n, text, rng.choice(["a", "a", "b", None])) for n, text in enumerate(texts)
    ]
    rows += [(*row, "a") for row in make_edge_case_rows()] + [
        rows[0],
        (None, "Home\nHome", "a"),
        (1, "Home", "tiny"),
    ]
    rows.append((2000, "\n".join(f"Home\nline {n}" for n in range(30_000)), "a"))
    docs = with_extra_columns(
        make_docs_df(spark, rows, "source"),
        "n_lines",
        "_dropped",
        "_lines",
        "host",
        "line",
    )
    cleaned_rows = drop_boilerplate_lines(docs, ratio=0.2).collect()
    assert Counter(
        (r.doc_id, r.text, r.n_lines, r.n_dropped) for r in cleaned_rows
    ) == Counter(brute_force_drop_boilerplate(rows, 0.2, 5))
    assert extra_columns_preserved(cleaned_rows) and any(
        row.n_dropped for row in cleaned_rows
    )


def test_ratio_threshold_is_per_site_and_exclusive(spark):
    page_counts = {"small": 9, "tied": 10, "large": 100}
    rows = [
        (n, f"page {n}" + "\nMenu" * (n < 5), site)
        for site, pages in page_counts.items()
        for n in range(pages)
    ]
    rows += [(n, "A much-copied article.", "mirror") for n in range(50)]
    cleaned_df = drop_boilerplate_lines(make_docs_df(spark, rows, "source"), ratio=0.5)
    dropped_counts = dict(cleaned_df.groupBy("source").sum("n_dropped").collect())
    assert dropped_counts == {"small": 5, "tied": 0, "large": 0, "mirror": 0}


def test_groups_by_url_host(spark):
    urls = [
        "http://www.Example.com/a",
        "https://example.com:8080/b?c",
        "not a url",
        None,
        "http://example.org",
    ]
    docs = make_docs_df(
        spark, [(n, f"Menu\n{n}", url) for n, url in enumerate(urls)], "url"
    )
    cleaned_df = drop_boilerplate_lines(docs, url_host("url"), min_pages=2)
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        "0",
        "1",
        "2",
        "3",
        "Menu\n4",
    ]


def test_handles_empty_input(spark):
    assert drop_boilerplate_lines(make_docs_df(spark, [], "source")).collect() == []
