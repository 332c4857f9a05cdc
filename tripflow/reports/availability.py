"""Current and historical station availability reports, based on stored five-minute windows.

``directory`` is the result of ``build_station_directory``. Windows are reduced to one row per station
before being joined to it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    hour_of_day,
    format_local_time,
    to_local_ntz,
)
from tripflow.operators.ranking import top_n
from tripflow.operators.sequences import with_overlapping_blocks
from tripflow.plans.live_store import WINDOW_SECONDS, windows_to_hours, is_empty

TOP_N = 10


def filter_latest_window(windows: DataFrame) -> DataFrame:
    """Return the rows with the latest ``window_start``, using a filter that is pushed down to the scan."""
    return windows.filter(
        F.col("window_start") == windows.agg(F.max("window_start")).scalar()
    )


def current_availability(windows: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the latest window for stations in the directory, with their names."""
    return filter_latest_window(windows).join(directory, "station_id")


def count_empty_stations(latest_window: DataFrame) -> DataFrame:
    """Return one row with the window's start, its local time label and its number of empty stations."""
    window_start = F.max("window_start")
    return latest_window.agg(
        window_start.alias("window_start"),
        format_local_time(window_start).alias("window_label"),
        F.count_if(is_empty()).alias("empty_stations"),
    )


def rank_by_bikes(
    latest_window: DataFrame, most_first: bool, limit: int = TOP_N
) -> DataFrame:
    """Return the ``current_availability`` stations with the fewest or most bikes, rounded to whole bikes."""
    direction = F.desc_nulls_last if most_first else F.asc_nulls_last
    rounded = latest_window.withColumn(
        "avg_bikes_available", F.round("avg_bikes_available")
    )
    ranked = top_n(rounded, [direction("avg_bikes_available"), "station_id"], limit)
    return ranked.selectExpr(
        "place",
        "display_name",
        "short_name as station_id",
        "avg_bikes_available",
        "window_start",
    )


def chronic_shortage(windows: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the stations that have spent the most time without bikes."""
    counts = (
        windows.filter(is_empty())
        .groupBy("station_id")
        .agg(F.count("*").alias("empty_windows"))
    )
    return rank_by_time_empty(counts.join(directory, "station_id"))


def shortage_with_summaries(
    windows: DataFrame, summaries: DataFrame, directory: DataFrame
) -> DataFrame:
    """Compute ``chronic_shortage`` over daily ``summaries`` and the remaining ``windows``, with a subtotal for each."""
    summary_counts = summaries.selectExpr(
        "station_id", "empty_windows as summarised_empty", "0L as stored_empty"
    )
    combined = summary_counts.union(
        windows.filter(is_empty()).selectExpr("station_id", "0L", "1L")
    )
    subtotal_cols = combined.columns[1:]
    counts = combined.groupBy("station_id").agg(
        *(F.sum(name).alias(name) for name in subtotal_cols)
    )
    counts = counts.withColumn(
        "empty_windows", F.expr("summarised_empty + stored_empty")
    )
    return rank_by_time_empty(counts.join(directory, "station_id"), *subtotal_cols)


def rank_by_time_empty(
    station_counts: DataFrame, *subtotal_cols: str, limit: int = TOP_N
) -> DataFrame:
    """Sum ``empty_windows`` and ``subtotal_cols`` across live ids sharing a name and short code, then rank by time empty."""
    name_cols = ("display_name", "short_name")
    totals = station_counts.groupBy(*name_cols).agg(
        *(F.sum(name).alias(name) for name in (*subtotal_cols, "empty_windows"))
    )
    sort_order = [F.desc("empty_windows"), *map(F.asc_nulls_last, name_cols)]
    ranked = top_n(totals.filter("empty_windows > 0"), sort_order, limit)
    return ranked.withColumn("hours_empty", windows_to_hours(F.col("empty_windows")))


def station_summaries(windows: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the window count, latest window start and mean available bikes for each known station."""
    stats = windows.groupBy("station_id").agg(
        F.count("*").alias("window_count"),
        F.max("window_start").alias("last_window_start"),
        F.avg("avg_bikes_available").alias("mean_bikes"),
    )
    enriched = stats.join(directory, "station_id")
    return enriched.selectExpr(
        "station_id as gbfs_station_id",
        "short_name",
        "display_name",
        *stats.columns[1:],
    )


def empty_timeline(windows: DataFrame) -> DataFrame:
    """Return the count and share of empty stations in each window."""
    return windows.groupBy("window_start").agg(
        format_local_time(F.col("window_start")).alias("window_label"),
        F.count("*").alias("stations"),
        F.count_if(is_empty()).alias("empty_stations"),
        F.avg(is_empty().cast("int")).alias("empty_share"),
    )


def empty_spells(windows: DataFrame) -> DataFrame:
    """Group consecutive empty windows into spells, with the following window's average as ``bikes_after``.

    Each empty window is labelled with the end of its spell, partitioned by station and day. Only
    segments that touch a day boundary are then partitioned by station alone and merged.
    """
    step_micros = WINDOW_SECONDS * 1_000_000
    day_micros = DAY_SECONDS * 1_000_000
    daily_desc_spec = Window.partitionBy("station_id", "block").orderBy(F.desc("at"))
    next_is_empty = (
        F.lag(F.when(is_empty(), F.col("at")))
        .over(daily_desc_spec)
        .eqNullSafe(F.col("at") + step_micros)
    )
    bikes_after = F.max("avg_bikes_available").over(
        daily_desc_spec.rangeBetween(-step_micros, -step_micros)
    )
    end_marker = F.when(
        ~next_is_empty,
        F.struct(
            "at",
            F.col("window_end").alias("spell_end"),
            bikes_after.alias("bikes_after"),
        ),
    )
    segments = (
        with_overlapping_blocks(
            windows.withColumn("at", F.unix_micros("window_start")),
            "at",
            -step_micros,
            day_micros,
        )
        .withColumn("ending", end_marker)
        .filter(~F.col("is_copy") & is_empty())
        .withColumn("ending", F.last("ending", ignorenulls=True).over(daily_desc_spec))
        .groupBy("station_id", "block", "ending")
        .agg(F.min("at").alias("first_at"), F.count("*").alias("window_count"))
    )
    is_intraday = F.col("ending").isNotNull() & (
        F.pmod("first_at", F.lit(day_micros)) >= step_micros
    )
    intraday_key = F.when(is_intraday, F.col("first_at"))
    cross_day_spec = Window.partitionBy("station_id", intraday_key).orderBy(
        F.desc("first_at")
    )
    return (
        segments.withColumn(
            "ending", F.last("ending", ignorenulls=True).over(cross_day_spec)
        )
        .groupBy("station_id", "ending")
        .agg(
            F.timestamp_micros(F.min("first_at")).alias("spell_start"),
            F.sum("window_count").alias("window_count"),
        )
        .select(
            "station_id",
            "spell_start",
            "ending.spell_end",
            "window_count",
            "ending.bikes_after",
        )
    )


def refill_times(spells: DataFrame) -> DataFrame:
    """Aggregate the time to refill for ``empty_spells`` by local start hour.

    A spell that ends in a data gap has an unknown length, so it is counted but excluded from the durations.
    """
    refill_minutes = F.when(
        F.col("bikes_after") > 0, F.col("window_count") * (WINDOW_SECONDS // 60)
    )
    return spells.groupBy(
        hour_of_day(to_local_ntz(F.col("spell_start"))).alias("local_hour")
    ).agg(
        F.count("*").alias("spells"),
        F.count(refill_minutes).alias("refilled_spells"),
        F.median(refill_minutes).alias("median_minutes"),
        F.max(refill_minutes).alias("longest_minutes"),
    )


def truck_responses(spells: DataFrame, stops: DataFrame) -> DataFrame:
    """Count the ``empty_spells`` ended by a truck and compute truck response times, per station.

    A refill is attributed to a truck that dropped off bikes between the spell's start and one window after its end.
    The range join is binned by station and hour to avoid pairing every spell with every stop at a busy station.
    """

    def to_hour_bin(micros_col: str) -> Column:
        return F.floor(F.col(micros_col) / (HOUR_SECONDS * 1_000_000))

    arrivals = (
        stops.filter("bikes_moved > 0")
        .select("station_id", F.unix_micros("arrived_at").alias("at"))
        .distinct()
    )
    bounds = {
        "since": F.unix_micros("spell_start"),
        "until": F.unix_micros("spell_end") + WINDOW_SECONDS * 1_000_000,
    }
    is_refilled = F.col("bikes_after") > 0
    wait_times = (
        spells.withColumns(bounds)
        .withColumn(
            "hour",
            F.explode_outer(
                F.when(
                    is_refilled, F.sequence(to_hour_bin("since"), to_hour_bin("until"))
                )
            ),
        )
        .join(
            arrivals.withColumn("hour", to_hour_bin("at")),
            ["station_id", "hour"],
            "left",
        )
        .groupBy("station_id", "since", "bikes_after")
        .agg(
            F.expr(
                "min(if(at >= since and at < until, at - since, null)) / 60e6 as wait"
            )
        )
    )
    return wait_times.groupBy("station_id").agg(
        F.count("*").alias("spell_count"),
        F.count("wait").alias("truck_refills"),
        (F.count_if(is_refilled) - F.count("wait")).alias("other_refills"),
        (F.count("*") - F.count_if(is_refilled)).alias("unresolved_spells"),
        F.avg("wait").alias("mean_wait_minutes"),
        F.max("wait").alias("max_wait_minutes"),
    )
