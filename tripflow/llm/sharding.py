"""Sharding by jump consistent hashing (Lamping and Veach, 2014), with no hash ring and minimal data movement."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import with_group_row_number

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key. Each key takes about ``ln(num_shards)`` jumps to higher shards."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * _MULTIPLIER + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((states >> np.uint64(33)) + np.uint64(1))
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the zero-based shard id for the column ``key``.

    Keys are hashed as strings, so widening the column type does not change shard assignments.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit integer, not {num_shards}"
        )

    def compute_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return F.arrow_udf(compute_shard_ids, "int")(F.xxhash64(F.col(key).cast("string")))


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, determined only by ``key`` and ``num_shards``, and ``slot``, the zero-based position in it.

    Slots are contiguous and ordered by a hash of ``doc_id``, giving a deterministic pseudorandom order.
    Rows with equal keys share a shard, as do rows with null keys. Rows with equal or null ids get adjacent
    slots. The text column is not read.
    """
    return with_group_row_number(
        docs.withColumn("shard", shard_for_key(key, num_shards)),
        "slot",
        "shard",
        ["doc_id"],
    )


def find_rows_to_reshard(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards are added, with ``shard`` and ``grown_shard``. All go to new shards."""
    sharded_df = docs.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "grown_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded_df.filter("shard != grown_shard")


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard. Each file holds a sorted range of slots."""
    sharded_df = assign_shards(docs, num_shards, key)
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
