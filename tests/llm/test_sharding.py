import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    with_extra_columns,
)
from tripflow.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    shard_for_key,
    write_shards,
)


def scalar_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_scalar_reference(shards):
    keys = np.append(
        np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 500), [0, -1, 1]
    )
    assert jump_hash(keys, shards).tolist() == [
        scalar_jump_hash(int(key) % 2**64, shards) for key in keys
    ]


def test_resharding_moves_minimal_rows_and_only_to_new_shards(spark):
    moved_rows = find_rows_to_reshard(
        spark.range(40_000).toDF("doc_id"), 8, 10
    ).toArrow()
    assert set(moved_rows["grown_shard"].to_pylist()) == {8, 9}
    assert np.bincount(moved_rows["shard"]) == pytest.approx([1000] * 8, rel=0.12)


def test_edge_case_rows_are_assigned_contiguous_slots(spark):
    rows = [*make_edge_case_rows(), *((doc_id, "same") for doc_id in range(200))]
    sharded_rows = assign_shards(
        with_extra_columns(make_docs_df(spark, rows), "shard", "slot"), 3
    ).collect()
    assert len(sharded_rows) == len(rows) and extra_columns_preserved(sharded_rows)
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == len(
        {doc_id for doc_id, _ in rows}
    )
    for shard in range(3):
        slots = sorted(row.slot for row in sharded_rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(make_docs_df(spark, []), 3).collect() == []


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    write_shards(spark.range(500).toDF("doc_id"), str(tmp_path / "shards"), 4)
    doc_ids = []
    for shard in range(4):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        doc_ids += [row["doc_id"] for row in rows]
    assert sorted(doc_ids) == list(range(500))


def test_zero_shard_count_raises(spark):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", 0)
