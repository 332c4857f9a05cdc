import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT,
    extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    make_random_text,
    with_extra_columns,
    words_of,
)
from tripflow.llm.decontamination import (
    WuManber,
    drop_contaminated,
    find_benchmark_passages,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = make_random_text(1, 25)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (2, "Größe, zwei"),
    (2, "solo"),
    (3, None),
    (4, "?!"),
    (None, "without an id"),
    (5, LONG_TEXT[-90:]),
    (6, "ha " * 12),
]
DOCS = [
    (
        1,
        f"{make_random_text(2, 300)} {QUESTION.upper().replace(' ', ', ')} {make_random_text(3, 5)}",
    ),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:18])),
    (4, " ".join(QUESTION.split()[3:13]) + " SOLO größe_zwei GRÖßE zwei"),
    (5, "ha " * 40 + "without an id"),
    *make_edge_case_rows(),
]


def brute_force_matches(text):
    words = words_of(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = words_of(item_text, WORD_PATTERN)
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
        bool(hit_positions),
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 6), st.integers(1, 30), st.integers(0, 700), st.integers(0, 2**32)
)
def test_wu_manber_finds_all_occurrences(
    pattern_length, num_patterns, stream_length, seed
):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, 3, (num_patterns, pattern_length)), axis=0)
    stream = rng.integers(-1, 3, stream_length)
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    ngrams = (tuple(stream[i : i + pattern_length]) for i in range(stream_length))
    expected = [
        (i, pattern_ids[ngram])
        for i, ngram in enumerate(ngrams)
        if ngram in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).find(stream))) == expected


def test_shift_table_skips_most_positions_in_unrelated_text():
    rng = np.random.default_rng(0)
    assert (
        len(
            WuManber(rng.integers(0, 5000, (300, 10))).stops(
                rng.integers(0, 5000, 100_000)
            )
        )
        < 200
    )


@pytest.mark.parametrize("pass_bytes", [1 << 20, 200])
def test_matches_brute_force(spark, pass_bytes):
    docs = with_extra_columns(
        make_docs_df(spark, DOCS).coalesce(2), "n_words", "Hit_Words", "found", "_more"
    )
    result_rows = find_benchmark_passages(
        docs, make_docs_df(spark, BENCHMARK_ITEMS, key="item_id"), pass_bytes=pass_bytes
    ).collect()
    assert len(result_rows) == len(DOCS) and extra_columns_preserved(result_rows)
    for row in result_rows:
        assert (
            row.n_words,
            row.hit_words,
            row.item_ids,
            row.contaminated,
        ) == brute_force_matches(row.text)
    assert {row.doc_id for row in result_rows if row.contaminated} == {1, 4, 5, 1007}


def test_drop_contaminated_preserves_schema_and_clean_rows(spark):
    docs = with_extra_columns(make_docs_df(spark, DOCS), "contaminated")
    clean_df = drop_contaminated(
        docs, make_docs_df(spark, BENCHMARK_ITEMS, key="item_id")
    )
    assert clean_df.dtypes == docs.dtypes and clean_df.count() == len(DOCS) - 4


def test_handles_empty_inputs(spark):
    assert drop_contaminated(
        make_docs_df(spark, DOCS), make_docs_df(spark, [], key="item_id")
    ).count() == len(DOCS)
    assert (
        find_benchmark_passages(
            make_docs_df(spark, []), make_docs_df(spark, BENCHMARK_ITEMS, key="item_id")
        ).collect()
        == []
    )
