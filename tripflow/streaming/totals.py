"""Streams that add each batch to running totals, where reprocessing a batch would double-count.

All state is kept in the store and committed atomically with the offsets it covers, so no message is
counted twice even if the checkpoint is lost. Unlike Spark's state store, this needs no watermark to
keep the working set small: each batch reads only the hours it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR_SECONDS
from tripflow.plans.live_store import (
    ALLOWED_LATENESS_SECONDS,
    WINDOW_KEY,
    WINDOW_SECONDS,
    windows_to_hours,
    is_empty,
    window_table,
)
from tripflow.schemas import LONG, TEXT, struct
from tripflow.sinks.store import Store, Table, Transaction
from tripflow.sources.feeds import readings
from tripflow.streaming.runner import Stream, make_idempotent_sink
from tripflow.workspace import cached, run_concurrently

# Windows seeded from history have null sums and are superseded by a computed window with the same key.
WINDOW_SUMS = window_table("window_sums", usable_count=LONG, bike_sum=LONG)
SHORTAGE_TOTALS = Table(
    "shortage_totals",
    struct(station_id=TEXT, window_count=LONG, empty_windows=LONG),
    keys=("station_id",),
)

_COVERAGE_SCHEMA = struct(
    first_offset=LONG,
    last_offset=LONG,
    message_count=LONG,
    usable_count=LONG,
    bike_sum=LONG,
)
LEDGER = Table(
    "ledger",
    struct(struct(commit_no=LONG, topic_partition=LONG), _COVERAGE_SCHEMA),
    keys=("commit_no", "topic_partition"),
    partition="commit_no div 1000",
)
# Bitmap of processed offsets: one bit per message and 64 offsets per block, grouped by arrival hour.
COVERED_OFFSETS = Table(
    "covered_offsets",
    struct(hour=LONG, topic_partition=LONG, block=LONG, bits=LONG),
    keys=("hour", "topic_partition", "block"),
    partition="hour div 24",
    period="hour",
)


def seed_shortage_totals(store: Store, history: DataFrame) -> None:
    """Seed the windows and their totals from stored history, unless the store already has commits."""
    if store.snapshot().version:
        return
    null_sums = dict.fromkeys(("usable_count", "bike_sum"), F.lit(None).cast("long"))
    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            lambda: txn.replace(WINDOW_SUMS, history.withColumns(null_sums)),
            lambda: txn.replace(
                SHORTAGE_TOTALS,
                _sum_shortage_totals(_compute_window_deltas(history, sign=1)),
            ),
        )


def shortage_stream(messages: DataFrame, store: Store, checkpoint: str) -> Stream:
    """Maintain each station's all-time count of empty windows. Late readings are never dropped.

    The totals are adjusted by the delta between the affected windows before and after each batch, so
    an empty window is retracted if a later reading raises its mean above 0.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        incoming = txn.merge(
            WINDOW_SUMS,
            _partial_sums_to_windows(
                _compute_partial_sums(_deduplicate_and_record_offsets(txn, batch_df))
            ),
            _merge_window_sums,
        )
        existing_df = store.snapshot().lookup(incoming)
        additions = _compute_window_deltas(
            _merge_window_sums(existing_df.unionByName(incoming.rows)), sign=1
        )
        txn.fold(
            SHORTAGE_TOTALS,
            additions.unionByName(_compute_window_deltas(existing_df, sign=-1)),
            _sum_shortage_totals,
        )

    return Stream(messages, make_idempotent_sink(store, process_batch), checkpoint)


def shortage_totals(store: Store) -> DataFrame:
    return store.read(SHORTAGE_TOTALS).withColumn(
        "hours_empty", windows_to_hours(F.col("empty_windows"))
    )


def ledger_stream(messages: DataFrame, store: Store, checkpoint: str) -> Stream:
    """Compute windowed availability and record each batch's offset ranges in the same commit.

    The watermark is committed too, so windows close exactly as in ``availability_stream``.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        max_event_time = txn.marks.get("newest_event", 0)
        with cached(
            _compute_partial_sums(_deduplicate_and_record_offsets(txn, batch_df))
        ) as partial_sums:
            open_windows = _partial_sums_to_windows(partial_sums).filter(
                F.unix_seconds("window_end") > max_event_time - ALLOWED_LATENESS_SECONDS
            )
            entries = aggregate_ledger(partial_sums).withColumn(
                "commit_no", F.lit(txn.version).cast("long")
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: txn.merge(WINDOW_SUMS, open_windows, _merge_window_sums),
                lambda: txn.append(LEDGER, entries),
            )
            txn.marks["newest_event"] = max(
                max_event_time, partial_sums.agg(F.max("newest_event")).first()[0] or 0
            )

    return Stream(messages, make_idempotent_sink(store, process_batch), checkpoint)


def aggregate_ledger(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries into an offset range and totals per topic partition."""
    return entries.groupBy("topic_partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        *(
            F.sum(name).alias(name)
            for name in ("message_count", "usable_count", "bike_sum")
        ),
    )


def _deduplicate_and_record_offsets(txn: Transaction, messages: DataFrame) -> DataFrame:
    """Record offsets as processed and return readings for previously unseen messages, regardless of arrival order."""
    bitmap_columns = {
        "hour": F.expr(f"unix_seconds(published_at) div {HOUR_SECONDS}"),
        "block": F.expr("shiftright(topic_offset, 6)"),
        "bits": F.expr("shiftleft(1L, int(topic_offset & 63))"),
    }

    def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
        return bitmaps.groupBy(*COVERED_OFFSETS.keys).agg(
            F.bit_or("bits").alias("bits")
        )

    indexed_df = messages.withColumns(bitmap_columns)
    existing_bitmaps = txn.store.snapshot().lookup(
        txn.merge(COVERED_OFFSETS, merge_bitmaps(indexed_df), merge_bitmaps)
    )
    joined_df = indexed_df.join(
        existing_bitmaps.withColumnRenamed("bits", "known"),
        list(COVERED_OFFSETS.keys),
        "left",
    )
    return readings(joined_df.filter("bits & coalesce(known, 0) = 0"))


def _compute_partial_sums(batch_df: DataFrame) -> DataFrame:
    """Aggregate by topic partition, station and window. Readings missing a station or event time get a null window."""
    event_seconds = F.when(
        F.col("station_id").isNotNull(), F.unix_seconds("event_time")
    )
    bike_count = F.when(event_seconds.isNotNull(), F.col("num_bikes_available"))
    window_start = F.timestamp_seconds(
        event_seconds - event_seconds % WINDOW_SECONDS
    ).alias("window_start")
    return batch_df.groupBy("topic_partition", "station_id", window_start).agg(
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.count("*").alias("message_count"),
        F.count(bike_count).alias("usable_count"),
        F.sum(F.coalesce(bike_count, F.lit(0))).alias("bike_sum"),
        F.max(event_seconds).alias("newest_event"),
    )


def _partial_sums_to_windows(partial_sums: DataFrame) -> DataFrame:
    null_columns = {
        "window_end": F.lit(None).cast("timestamp"),
        "avg_bikes_available": F.lit(None).cast("double"),
    }
    return _merge_window_sums(
        partial_sums.filter(F.col("window_start").isNotNull()).withColumns(null_columns)
    )


def _merge_window_sums(windows: DataFrame) -> DataFrame:
    has_sums = F.sum("usable_count").isNotNull()
    window_end = F.timestamp_seconds(F.unix_seconds("window_start") + WINDOW_SECONDS)
    mean = F.try_divide(F.sum("bike_sum"), F.sum("usable_count"))
    return windows.groupBy(*WINDOW_KEY).agg(
        F.when(has_sums, window_end).otherwise(F.max("window_end")).alias("window_end"),
        F.when(has_sums, mean)
        .otherwise(F.max("avg_bikes_available"))
        .alias("avg_bikes_available"),
        F.sum("usable_count").alias("usable_count"),
        F.sum("bike_sum").alias("bike_sum"),
    )


def _compute_window_deltas(windows: DataFrame, sign: int) -> DataFrame:
    empty_delta = F.when(is_empty(), sign).otherwise(0)
    return windows.select(
        "station_id",
        F.lit(sign).alias("window_count"),
        empty_delta.alias("empty_windows"),
    )


def _sum_shortage_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("station_id").agg(
        *(F.sum(name).alias(name) for name in ("window_count", "empty_windows"))
    )
