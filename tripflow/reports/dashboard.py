"""Dashboard panels as two long-format tables: one for trips and one for live availability."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import format_local_time
from tripflow.plans.dimensions import build_dim_date
from tripflow.plans.live_store import is_empty
from tripflow.reports import availability, ridership


def history_panels(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the four trip history panels as rows of ``panel``, ``label`` and ``trip_count``."""
    panels = {
        "trips_per_day": (
            ridership.trips_per_day(fact, build_dim_date(fact.sparkSession)),
            "string(trip_date)",
        ),
        "busiest_start_stations": (
            ridership.busiest_start_stations(fact, stations),
            "station_name",
        ),
        "member_casual_split": (ridership.member_casual_split(fact), "member_casual"),
        "duration_histogram": (
            ridership.duration_histogram(fact),
            "concat(from_minutes, '-', to_minutes)",
        ),
    }
    labelled = {
        name: df.selectExpr(f"{label_expr} as label", "trip_count")
        for name, (df, label_expr) in panels.items()
    }
    return _union_panels(labelled)


def station_overview(
    windows: DataFrame, directory: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Build the input for the live panels, with one row per station and the latest window resolved once.

    ``window_start`` and ``avg_bikes_available`` come from the latest window and are null for
    stations missing from it. ``known`` is true for stations in the directory. If ``totals`` provides
    precomputed ``empty_windows`` per station, ``windows`` only needs to contain the latest window.
    """
    (latest_start_micros,) = windows.selectExpr(
        "unix_micros(max(window_start))"
    ).first()
    latest_cols = ("window_start", "avg_bikes_available")
    latest_window = windows.filter(
        F.col("window_start")
        == F.timestamp_micros(F.lit(latest_start_micros).cast("long"))
    )
    if totals is None:
        totals = windows.filter(is_empty()).selectExpr(
            "station_id", "1L as empty_windows"
        )
    return (
        latest_window.select("station_id", *latest_cols)
        .unionByName(
            totals.select("station_id", "empty_windows"), allowMissingColumns=True
        )
        .groupBy("station_id")
        .agg(
            F.sum("empty_windows").alias("empty_windows"),
            *(F.max(name).alias(name) for name in latest_cols),
        )
        .join(directory.withColumn("known", F.lit(True)), "station_id", "left")
    )


def live_panels(overview: DataFrame) -> DataFrame:
    """Build the four live panels. Each reads the ``station_overview`` result, so callers should cache or materialize it."""
    latest_window = overview.filter("window_start is not null")
    empty_summary = availability.count_empty_stations(latest_window)

    def build_ranking_panel(most_first: bool) -> DataFrame:
        ranked = availability.rank_by_bikes(latest_window.filter("known"), most_first)
        return ranked.selectExpr(
            "place",
            "display_name",
            "station_id as short_name",
            "avg_bikes_available as amount",
        )

    placeholder_exprs = (
        "1L as place",
        "string(null) as display_name",
        "string(null) as short_name",
    )
    shortage_ranking = availability.rank_by_time_empty(overview.filter("known"))
    panels = {
        "stations_empty_now": empty_summary.selectExpr(
            *placeholder_exprs, "double(empty_stations) as amount"
        ),
        "lowest_availability_now": build_ranking_panel(most_first=False),
        "highest_availability_now": build_ranking_panel(most_first=True),
        "chronic_shortage": shortage_ranking.selectExpr(
            "place", "display_name", "short_name", "hours_empty as amount"
        ),
    }
    return _union_panels(panels).withColumn(
        "window_label",
        latest_window.agg(format_local_time(F.max("window_start"))).scalar(),
    )


def _union_panels(panels: dict[str, DataFrame]) -> DataFrame:
    labelled = (
        df.select(F.lit(name).alias("panel"), "*") for name, df in panels.items()
    )
    return reduce(DataFrame.unionByName, labelled)
