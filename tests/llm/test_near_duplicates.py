import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    extra_columns_preserved,
    make_docs_df,
    brute_force_duplicate_groups,
    make_edge_case_rows,
    make_random_text,
    build_shingles,
    with_extra_columns,
)
from tripflow.llm import components, near_duplicates
from tripflow.llm.minmax import MinMaxHash
from tripflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_changes):
        words[position] = f"w{seed}"
    return " ".join(words)


def make_adversarial_corpus() -> list[tuple]:
    """Build a corpus of duplicates, mutated copies, a similarity chain, a shared passage, and near-threshold pairs."""
    chain_words = make_random_text(1, 400).split()
    shared_passage = make_random_text(2, 80)
    texts = [make_random_text(3, 50)] * 40 + [
        make_random_text(3, 50).upper(),
        "one",
        "One",
        "one two",
        "two one",
    ]
    texts += [mutate_text(make_random_text(4, 100), n, n % 9) for n in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{shared_passage} {make_random_text(100 + n // 2, 6 + n // 3)}"
        for n in range(120)
    ]
    texts += [
        make_random_text(300 + n, num_words)
        for n in range(20)
        for num_words in (101, 81 - n % 2)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force_comparison(spark, width):
    rows = make_adversarial_corpus()
    groups = find_near_duplicate_groups(
        make_docs_df(spark, rows), MinMaxHash(width)
    ).collect()
    expected = brute_force_duplicate_groups(rows, width)
    assert sorted(groups) == [
        (
            doc_id,
            len(build_shingles(text, width)),
            expected[doc_id],
            expected[doc_id] == doc_id,
        )
        for doc_id, text in rows
    ]


def test_groups_are_unchanged_with_small_tiles_and_shuffle_joins(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 8)
    rows = make_adversarial_corpus()
    groups_df = find_near_duplicate_groups(make_docs_df(spark, rows), MinMaxHash(2))
    assert dict(
        groups_df.select("doc_id", "component_id").collect()
    ) == brute_force_duplicate_groups(rows, 2)


def test_large_star_shaped_cluster_skips_tile_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "_links_between_components",
        lambda *_: pytest.fail("tiles were compared"),
    )
    original = make_random_text(0, 100)
    rows = [*((n, mutate_text(original, n, 4)) for n in range(3000)), (3000, original)]
    groups_df = find_near_duplicate_groups(make_docs_df(spark, rows), MinMaxHash(2))
    assert groups_df.groupBy("component_id").count().collect() == [(0, 3001)]


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_in_single_task_and_distributed_modes(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    path_nodes = random.Random(0).sample(range(40), 40)
    edges_df = spark.createDataFrame(
        [*zip(path_nodes, path_nodes[1:]), *((99, n) for n in range(50, 99))],
        "src long, dst long",
    )
    expected = dict.fromkeys(path_nodes, 0) | dict.fromkeys(range(50, 100), 50)
    assert dict(components.compute_connected_components(edges_df).collect()) == expected


def test_min_and_max_hash_collision_rates_match_jaccard_similarity():
    hasher = MinMaxHash(1)
    shingle_sets = hasher.sets(
        pa.array(
            [
                make_random_text(n, num_words)
                for n in range(2000)
                for num_words in (10, 8)
            ]
        )
    )
    signatures = hasher.signatures(
        shingle_sets.offsets.to_numpy()[:-1], shingle_sets.values.to_numpy()
    )
    collisions = signatures[:, ::2] == signatures[:, 1::2]
    assert len(signatures) == 2 * hasher.permutations
    assert [half.mean() for half in np.split(collisions, 2)] == pytest.approx(
        [0.8, 0.8], abs=0.005
    )
    assert collisions.mean(axis=0).var() < 0.8 * 0.2 / len(signatures)
    assert (
        collisions.reshape(-1, hasher.band_rows, 2000).all(axis=1).any(axis=0).mean()
        > 0.999
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, None),
        (2, ""),
        (3, mutate_text(LONG_TEXT, 0, 100)),
        (None, "x"),
    ]
    docs_df = with_extra_columns(make_docs_df(spark, rows), "kept", "node", "_stays")
    groups = find_near_duplicate_groups(docs_df).collect()
    assert len(groups) == len(rows)
    assert [(row.doc_id, row.component_id) for row in groups if not row.kept] == [
        (1007, 3)
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and extra_columns_preserved(
        deduplicated_rows := deduplicated_df.collect()
    )
    assert len(deduplicated_rows) == len(rows) - 2 and {
        row[:2] for row in deduplicated_rows
    } == set(rows) - {(1007, LONG_TEXT)}


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []
