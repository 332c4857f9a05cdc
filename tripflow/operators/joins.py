"""Joins that choose between a broadcast and a shuffle based on estimated in-memory size.

Spark estimates a Parquet table's size from its compressed bytes. Keys such as station and window compress
a hundredfold, so by default it would broadcast tables that do not fit in executor memory.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tripflow.workspace import materialize, materialize_measured

MAX_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 64
_SALT_BUCKETS = 16
_HOT_KEY_SHARE = 0.001
_MAX_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 5


def estimate_memory_size(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of ``rows`` in a hash table, in bytes."""
    field_sizes = (
        _estimate_value_size(F.col(field.name), field.dataType) for field in rows.schema
    )
    return F.zeroifnull(F.sum(sum(field_sizes, F.lit(_ROW_OVERHEAD_BYTES))))


def with_join_hint(rows: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if ``size`` (in bytes) is within the broadcast limit, otherwise a sort-merge join."""
    return rows.hint("broadcast" if size <= MAX_BROADCAST_BYTES else "merge")


def join_lookup(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Materialize ``lookup`` and estimate its size, then inner-join it to the possibly skewed ``rows``."""
    lookup, metrics = materialize_measured(
        lookup, "lookup", size=estimate_memory_size(lookup)
    )
    return join_skewed(
        computed_once(rows, metrics["size"]), lookup, keys, metrics["size"]
    )


def computed_once(rows: DataFrame, size: int) -> DataFrame:
    """Materialize ``rows`` if ``join_skewed`` would scan them twice for a lookup of ``size`` bytes."""
    return rows if size <= MAX_BROADCAST_BYTES else materialize(rows, "rows")


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    size: int,
    how: str = "inner",
) -> DataFrame:
    """Join the possibly skewed ``rows`` with a ``lookup`` of ``size`` bytes in memory.

    If the lookup is too large to broadcast, a first pass over ``rows`` finds the hot keys. Only those
    are salted, so the rest of the lookup is shuffled once. The salt also forces a dedicated shuffle
    on both sides, without which Spark can't split skewed partitions any further.
    """
    if size <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    num_salts = _salts_per_key(rows, lookup, keys)
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def semi_join(rows: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    """Return the ``rows`` that match ``keys``, using a null-safe semi join suited to large inputs with few matches.

    ``size`` is the estimated size of ``keys`` in bytes. If they are too large to broadcast, ``rows`` is
    prefiltered with a Bloom filter, so the shuffle scales with ``keys`` rather than ``rows``.
    """
    key = F.struct(*keys.columns)
    if size > MAX_BROADCAST_BYTES:
        rows = _apply_bloom_filter(
            rows, keys, min(_MAX_FILTER_WORDS, size // _ROW_OVERHEAD_BYTES)
        )
    return rows.join(
        with_join_hint(keys.select(key.alias("_wanted")), size),
        key == F.col("_wanted"),
        "left_semi",
    )


def _salts_per_key(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets per key: ``_SALT_BUCKETS`` for hot keys, otherwise 1.

    At most ``1 / _HOT_KEY_SHARE`` keys are treated as hot, including all whose share of ``rows``
    exceeds ``_HOT_KEY_SHARE``.
    """
    # Hashes depend on the data type, so cast both sides to their common wider type first.
    common_schema = rows.select(*keys).union(lookup.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )
    hot_key_hashes = (
        rows.select(key_hash.alias("key")).freqItems(["key"], _HOT_KEY_SHARE).first()[0]
    )
    return F.when(key_hash.isin(hot_key_hashes), _SALT_BUCKETS).otherwise(1)


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """Prefilter ``rows`` with a blocked Bloom filter of ``words`` 64-bit words. Each key sets bits in one word."""
    word_index = F.pmod(F.hash(*keys.columns), F.lit(words))
    key_hash = F.xxhash64(*keys.columns)
    offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), bit) for bit in offsets),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _estimate_value_size(value: Column, kind: DataType) -> Column:
    slot_size = F.lit(8).cast("long")
    match kind:
        case StringType() | BinaryType():
            return slot_size + F.zeroifnull(F.octet_length(value))
        case StructType():
            return sum(
                (
                    _estimate_value_size(value[field.name], field.dataType)
                    for field in kind
                ),
                slot_size,
            )
        case ArrayType():
            return F.coalesce(
                F.aggregate(
                    value,
                    slot_size,
                    lambda acc, x: acc + _estimate_value_size(x, kind.elementType),
                ),
                slot_size,
            )
    return slot_size
