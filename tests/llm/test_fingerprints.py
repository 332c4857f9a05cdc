import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    LONG_TEXT,
    extra_columns_preserved,
    make_docs_df,
    jaccard,
    make_edge_case_rows,
    make_random_text,
    build_shingles,
    with_extra_columns,
)
from tripflow.llm.fingerprints import Fingerprinter
from tripflow.llm.texts import mix64, shingle_hashes


def estimate_similarities(spark, fingerprinter, pairs):
    pairs_df = make_docs_df(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], "other"
    ).coalesce(2)
    fingerprints_df = fingerprinter.add_to(
        fingerprinter.add_to(pairs_df), "other", "theirs"
    )
    similarities_df = fingerprints_df.select(
        "doc_id", fingerprinter.likeness("fingerprint", "theirs")
    )
    return np.array([similarity for _, similarity in sorted(similarities_df.collect())])


@pytest.mark.parametrize(
    ("bits", "words"), [(1, 600), (2, 10), (4, 10), (4, 600), (8, 60)]
)
def test_jaccard_estimates_are_unbiased_for_dense_and_sparse_bins(spark, bits, words):
    pairs = [
        (
            make_random_text(n, 2 * words),
            f"{make_random_text(n, words)} {make_random_text(-n, words // 2)}",
        )
        for n in range(1, 301)
    ]
    errors = estimate_similarities(spark, Fingerprinter(bits=bits), pairs) - jaccard(
        *(build_shingles(text, 5) for text in pairs[0])
    )
    assert abs(errors.mean()) < 0.012
    assert errors.std() < 0.07


def test_similarity_of_identical_empty_long_and_unrelated_texts(spark):
    second_half = " ".join(LONG_TEXT.split()[100_000:])
    pairs = [
        ("One  two", "one TWO\n"),
        (None, ""),
        (LONG_TEXT, second_half),
        (None, "word"),
    ]
    pairs += [(make_random_text(n, 1), make_random_text(-n, 1)) for n in range(1, 100)]
    identical, empty, half_overlap, *unrelated = estimate_similarities(
        spark, Fingerprinter(), pairs
    )
    assert identical == empty == 1
    assert half_overlap == pytest.approx(0.5, abs=0.1)
    assert 0 <= min(unrelated) and max(unrelated) < 0.08


def test_handles_edge_case_rows(spark):
    fingerprinter = Fingerprinter()
    docs_df = with_extra_columns(
        make_docs_df(spark, make_edge_case_rows()), "fingerprint"
    )
    rows = fingerprinter.add_to(docs_df).collect()
    assert extra_columns_preserved(rows) and [len(row.fingerprint) for row in rows] == [
        16
    ] * len(make_edge_case_rows())
    assert [row.doc_id for row in rows if not any(row.fingerprint)] == [
        1000,
        1001,
        1002,
    ]
    assert rows == fingerprinter.add_to(docs_df.coalesce(1)).collect()
    null_similarity = fingerprinter.likeness(
        F.lit(None).cast("array<long>"), F.lit(rows[-1].fingerprint)
    )
    assert spark.range(1).select(null_similarity).first()[0] is None
    assert fingerprinter.add_to(make_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize("bins", [64, 256])
def test_short_text_densification_matches_sequential_probing(bins):
    texts = pa.array(
        [
            make_random_text(num_words, num_words)
            for num_words in (1, 2, 2, 3, 7, 8, 9, 15, 17, 40)
        ]
    )
    probes = (
        (mix64(np.arange(30 * bins * bins)) % np.uint64(bins))
        .reshape(-1, bins)
        .T.tolist()
    )
    offsets, hashes = shingle_hashes(texts, 1)
    for fingerprint, start, end in zip(
        Fingerprinter(bins, 8, 1).of_texts(texts), offsets, offsets[1:]
    ):
        minima = {
            value * bins >> 64: value >> 1
            for value in sorted(hashes[start:end].tolist(), reverse=True)
        }
        densified = [
            next(
                minima[source_bin]
                for source_bin in [bin_index, *probes[bin_index]]
                if source_bin in minima
            )
            + bin_index
            for bin_index in range(bins)
        ]
        assert (
            fingerprint.values.to_numpy().tobytes()
            == mix64(np.array(densified, np.uint64)).astype(np.uint8).tobytes()
        )
