import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    make_random_text,
    read_parquet_rows,
    with_extra_columns,
)
from tripflow.llm.packing import (
    pack,
    sequences,
    shortest_pack_first,
    tokenize_into_pieces,
)
from tripflow.llm.subwords import BytePairs, resolve_vocabulary_path

EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t \u0085 　\x1c'sdaé1!\U0001f6b2") | st.text()


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(vocabulary, texts):
    offsets, token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, database=None, max_examples=500)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_token_ids_match_tokenizers_library(vocabulary, tokenize, texts):
    assert encode_texts(vocabulary, texts) == [tokenize(text) for text in texts]


def test_token_ids_match_reference_on_sample_corpus(vocabulary, tokenize, sample):
    texts = [row["text"] for row in read_parquet_rows(sample)]
    assert encode_texts(vocabulary, texts) == [tokenize(text) for text in texts]


def test_token_ids_match_reference_on_long_words_and_whitespace_runs(
    vocabulary, tokenize
):
    texts = [
        "x" * 200_000,
        "\n" * 1_100_000 + "a",
        *("\n" * size + suffix for size in range(254, 261) for suffix in " b"),
    ]
    assert encode_texts(vocabulary, texts) == [tokenize(text) for text in texts]


def test_unsupported_tokenizer_type_raises():
    with pytest.raises(ValueError):
        BytePairs.from_json(resolve_vocabulary_path("word_bpe_49k.json"))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=120))
def test_histogram_packing_matches_worst_fit_decreasing(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        if loads and min(loads) + length <= 20:
            loads[loads.index(min(loads))] += length
        else:
            loads.append(length)
    packs = [
        pattern.lengths
        for pattern in shortest_pack_first(Counter(lengths), 20)
        for _ in range(pattern.sequences)
    ]
    assert sorted(map(sum, packs)) == sorted(loads)
    assert sorted(
        length for pack_lengths in packs for length in pack_lengths
    ) == sorted(lengths)


def test_packing_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(0)
    patterns = shortest_pack_first(
        {length: rng.randint(1, 10**8) for length in range(1, 1025)}, 1024
    )
    assert len(patterns) <= 2 * 1024
    assert sum(p.used * p.sequences for p in patterns) > 0.97 * 1024 * sum(
        p.sequences for p in patterns
    )


def test_documents_round_trip_through_packed_sequences(spark, vocabulary, tokenize):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(make_random_text(n, n % 40) for n in range(200)),
    ]
    packed_df = pack(
        tokenize_into_pieces(
            make_docs_df(spark, enumerate(texts)).coalesce(2), vocabulary, 64
        ),
        64,
    )
    sequences_by_id = {
        row.sequence_id: row
        for row in sequences(packed_df, 64, padding_id=70_000).collect()
    }
    assert sorted(sequences_by_id) == list(range(len(sequences_by_id)))
    for row in sequences_by_id.values():
        assert np.frombuffer(row.ids, "<u4")[sum(row.lengths) :].tolist() == [
            70_000
        ] * (64 - sum(row.lengths))
    restored_tokens = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "start").collect():
        assert piece.start == len(restored_tokens[piece.doc_id])
        token_ids = np.frombuffer(sequences_by_id[piece.sequence_id].ids, "<u4")
        restored_tokens[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert list(restored_tokens.values()) == [[*tokenize(text), 0] for text in texts]


def test_edge_case_rows_are_packed_without_overlap(
    spark, vocabulary, tokenize, no_broadcasts
):
    pieces_df = tokenize_into_pieces(
        with_extra_columns(
            make_docs_df(spark, make_edge_case_rows()).coalesce(2), "length", "ids"
        ),
        vocabulary,
    )
    packed_rows = pack(
        with_extra_columns(pieces_df, "offset", "_rank", "_run")
    ).collect()
    token_positions = {
        (row.sequence_id, row.offset + i)
        for row in packed_rows
        for i in range(row.length)
    }
    assert len(token_positions) == sum(
        len(tokenize(text)) + 1 for _, text in make_edge_case_rows()
    ) and extra_columns_preserved(packed_rows)
    assert (
        pack(tokenize_into_pieces(make_docs_df(spark, []), vocabulary)).collect() == []
    )
    with pytest.raises(ValueError):
        pack(pieces_df, capacity=10)
