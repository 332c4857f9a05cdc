"""Ordered per-key computations that never put a key's entire time series into one task.

Each series is partitioned into time blocks. Window functions run within a block, and only a small
overlap or one summary row per block is carried over to the next.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import DAY_SECONDS


def with_overlapping_blocks(
    rows: DataFrame, time_col: str, overlap: int, block_width: int
) -> DataFrame:
    """Add ``block``, and copy each row into the block containing ``time_col + overlap`` if it differs.

    A window over (key, block) then includes all rows up to ``overlap`` away: earlier ones for a
    positive overlap, later ones for a negative one. ``is_copy`` marks the rows to drop afterwards.
    """
    base_block = F.expr(
        f"`{time_col}` div {block_width} - int(`{time_col}` % {block_width} < 0)"
    )
    block_offset = F.floor(
        (F.pmod(time_col, F.lit(block_width)) + overlap) / block_width
    )
    blocks = F.when(block_offset == 0, F.array(base_block)).otherwise(
        F.array(base_block, base_block + block_offset)
    )
    exploded = rows.select("*", F.posexplode(blocks).alias("is_copy", "block"))
    return exploded.withColumn("is_copy", F.col("is_copy") == 1)


def with_lag_within_gap(
    rows: DataFrame, key: str, seconds_col: str, max_gap: int, value: str, name: str
) -> DataFrame:
    """Add the previous row's ``value`` as ``name``, keeping only rows at most ``max_gap`` seconds after that row.

    Expects ``rows`` to be unique by key and second, so a key's block has at most one row per second of a day.
    """
    window = Window.partitionBy(key, "block").orderBy(seconds_col)
    gap = F.try_subtract(F.col(seconds_col), F.lag(seconds_col).over(window))
    return (
        with_overlapping_blocks(rows, seconds_col, max_gap, DAY_SECONDS)
        .withColumns({name: F.lag(value).over(window), "_gap": gap})
        .filter(~F.col("is_copy") & (F.col("_gap") <= max_gap))
        .select(*rows.columns, name)
    )


def with_preceding_max(
    rows: DataFrame, key: str, seconds_col: str, value: Column, name: str
) -> DataFrame:
    """Add the maximum ``value`` over the key's preceding rows. Expects one row per key and second."""
    return _with_running_extreme(
        rows, key, seconds_col, value, name, F.asc, F.max, F.greatest
    )


def with_following_min(
    rows: DataFrame, key: str, seconds_col: str, value: Column, name: str
) -> DataFrame:
    """Add the minimum ``value`` over the key's following rows. Expects one row per key and second."""
    return _with_running_extreme(
        rows, key, seconds_col, value, name, F.desc, F.min, F.least
    )


def _with_running_extreme(
    rows: DataFrame,
    key: str,
    seconds_col: str,
    value: Column,
    name: str,
    sort_order: Callable[[str], Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a running min or max by combining the result within a row's day with that of prior days in sort order."""
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.withColumn("_block", F.floor(F.col(seconds_col) / DAY_SECONDS))
    carryover = (
        blocks.groupBy(key, "_block")
        .agg(aggregate(value).alias("_carry"))
        .withColumn(
            "_carry",
            aggregate("_carry").over(
                preceding.partitionBy(key).orderBy(sort_order("_block"))
            ),
        )
    )
    within_block = aggregate(value).over(
        preceding.partitionBy(key, "_block").orderBy(sort_order(seconds_col))
    )
    joined = blocks.join(carryover, [key, "_block"])
    return joined.select(
        *rows.columns, combine(within_block, F.col("_carry")).alias(name)
    )


def longest_gaps(events: DataFrame, key: str, seconds_col: str) -> DataFrame:
    """Return each key's number of distinct timestamps (``moments``) and ``longest_gap`` between consecutive ones."""
    gap = F.col(seconds_col) - F.lag(seconds_col).over(
        Window.partitionBy(key, "block").orderBy(seconds_col)
    )
    block_stats = (
        events.select(key, seconds_col)
        .distinct()
        .withColumn("block", F.expr(f"`{seconds_col}` div {DAY_SECONDS}"))
        .withColumn("gap", gap)
        .groupBy(key, "block")
        .agg(
            F.count("*").alias("moments"),
            F.min(seconds_col).alias("first"),
            F.max(seconds_col).alias("last"),
            F.max("gap").alias("gap"),
        )
    )
    previous_block_end = F.lag("last").over(Window.partitionBy(key).orderBy("block"))
    return (
        block_stats.withColumn(
            "gap", F.greatest("gap", F.try_subtract(F.col("first"), previous_block_end))
        )
        .groupBy(key)
        .agg(F.sum("moments").alias("moments"), F.max("gap").alias("longest_gap"))
    )


def hourly_balance(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise each key's running balance by hour from ``events`` (wall-clock time ``at``, ``change`` of 1 or -1).

    The balance starts at 0, and events with the same timestamp are applied together. Return one row per
    key, ``day`` and ``hour`` with events, containing the counts ``rises`` and ``falls``, the timestamps
    ``first_at`` and ``last_at``, and the ``lowest``, ``highest`` (first reached at ``highest_at``) and
    ``closing`` balance, each measured after events are applied.
    """
    block_keys = list(dict.fromkeys([*keys, "day", "hour"]))
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net_change = F.col("rises") - F.col("falls")
    balances = (
        events.groupBy(*keys, "at")
        .agg(
            F.count_if(F.col("change") > 0).alias("rises"),
            F.count_if(F.col("change") < 0).alias("falls"),
        )
        .withColumns({"day": F.col("at").cast("date"), "hour": F.hour("at")})
        .withColumn(
            "level",
            F.sum(net_change).over(
                running_window.partitionBy(*block_keys).orderBy("at")
            ),
        )
    )
    hourly_stats = balances.groupBy(*block_keys).agg(
        F.sum("rises").alias("rises"),
        F.sum("falls").alias("falls"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.min("level").alias("lowest"),
        F.min(F.struct((-F.col("level")).alias("depth"), "at")).alias("peak"),
    )
    closing_balance = F.sum(net_change).over(
        running_window.partitionBy(*keys).orderBy("first_at")
    )
    opening_balance = F.col("closing") - net_change
    return hourly_stats.withColumn("closing", closing_balance).select(
        *block_keys,
        "rises",
        "falls",
        "first_at",
        "last_at",
        (opening_balance + F.col("lowest")).alias("lowest"),
        (opening_balance - F.col("peak.depth")).alias("highest"),
        F.col("peak.at").alias("highest_at"),
        "closing",
    )
