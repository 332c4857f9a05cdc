"""Column, lookup join and row numbering helpers for DataFrames with arbitrary schemas and unknown key skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.joins import estimate_memory_size
from tripflow.workspace import materialize_measured, get_task_slots

MAX_BROADCAST_BYTES = 16 << 20

# A hot key covering a third of all rows is salted into buckets about the size of the largest unsalted key.
_HOT_KEY_FRACTION = 0.005
_NUM_SALT_BUCKETS = 64
_RANGES_PER_SLOT = 4


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(rows: DataFrame, value: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    struct_col = unique_column_name(rows, "fields")
    df = rows.withColumn(struct_col, value)
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def row_key(*extra_cols: str | Column) -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. Identical rows share a key."""
    return F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("text", *extra_cols).alias("content")
    )


class LookupTable:
    """A materialized table with a size estimate, keyed by its first column, for joining to DataFrames of any size."""

    def __init__(self, rows: DataFrame, label: str):
        self.table, metrics = materialize_measured(
            rows, label, size=estimate_memory_size(rows)
        )
        self.size = metrics["size"]

    def attach(
        self,
        rows: DataFrame,
        key: Column,
        how: str = "left",
        spread_by: Column | None = None,
    ) -> DataFrame:
        """Join the value columns to ``rows`` on ``key``: a broadcast join if the table is small, else sort-merge.

        If the key may be skewed, pass ``spread_by``, a column that varies among rows with the same key. An
        extra pass then detects the hot keys, and only those are salted.
        """
        lookup_key_col, *value_cols = self.table.columns
        key_col = unique_column_name(rows, "key")
        salt_col = unique_column_name(rows, "salt")
        rows = rows.withColumn(key_col, key).drop(*value_cols)
        lookup = self.table.withColumnRenamed(lookup_key_col, key_col)
        join_keys = [key_col]
        if self.size <= MAX_BROADCAST_BYTES:
            return rows.join(F.broadcast(lookup), join_keys, how).drop(*join_keys)
        if spread_by is not None:
            hot_key_hashes = (
                rows.select(F.xxhash64(key_col).alias("key"))
                .freqItems(["key"], _HOT_KEY_FRACTION)
                .first()[0]
            )
            num_salts = F.when(
                F.xxhash64(key_col).isin(hot_key_hashes), _NUM_SALT_BUCKETS
            ).otherwise(1)
            rows = rows.withColumn(salt_col, F.pmod(F.hash(spread_by), num_salts))
            lookup = lookup.withColumn(
                salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            join_keys.append(salt_col)
        return rows.join(lookup.hint("merge"), join_keys, how).drop(*join_keys)


def with_group_row_number(
    rows: DataFrame, name: str, group_col: str, id_cols: list[str]
) -> DataFrame:
    """Add consecutive zero-based row numbers per integer ``group_col`` value, ordered by a hash of ``id_cols``.

    Each group is bucketed by hash range. Buckets are numbered independently and offset by the row count of
    the preceding buckets, so no task has to process a whole group and the result is independent of
    partitioning and cluster size. The input is scanned twice, first for these columns only, and must be
    deterministic.
    """
    bucket_bits = (_RANGES_PER_SLOT * get_task_slots(rows.sparkSession)).bit_length()
    row_hash = F.xxhash64(*id_cols)
    bucket = F.shiftleft(F.col(group_col).cast("long"), bucket_bits) + F.shiftright(
        row_hash, 64 - bucket_bits
    )
    bucket_col = unique_column_name(rows, "cell")
    offset_col = unique_column_name(rows, "before")

    bucket_counts = rows.groupBy(
        F.col(group_col).alias("group"), bucket.alias("cell")
    ).count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("group").orderBy("cell")
    ) - F.col("count")
    offset_lookup = LookupTable(
        bucket_counts.select("cell", bucket_offset.alias(offset_col)), "rank-shifts"
    )

    local_row_number = (
        F.row_number().over(Window.partitionBy(bucket_col).orderBy(row_hash, *id_cols))
        - 1
    )
    numbered_rows = offset_lookup.attach(
        rows.withColumn(bucket_col, bucket).withColumn(name, local_row_number),
        F.col(bucket_col),
    )
    return numbered_rows.withColumn(name, F.col(offset_col) + F.col(name)).drop(
        bucket_col, offset_col
    )
