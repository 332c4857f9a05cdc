"""Route reports. A route is an ordered pair of start and end stations, including round trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.ranking import top_n_per_key
from tripflow.schemas import BYTES, LONG, TEXT, struct
from tripflow.sinks.store import Table

ROUTE_KEY = ("start_station_id", "end_station_id")
ROUTE_SKETCHES = Table(
    "route_sketches",
    struct(region=TEXT, trip_month=TEXT, trip_count=LONG, routes=BYTES),
    keys=("region", "trip_month"),
)

# 2**15 registers make a sketch of 32 KiB at most, with a standard error of 0.6%.
_SKETCH_BITS = 15


def top_routes(fact: DataFrame, stations: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top routes by trip count per region and month, with the latest station names."""
    group_keys = ("region", "trip_month")
    routes = _filter_trips_with_route(fact).groupBy(*group_keys, *ROUTE_KEY)
    routes = routes.agg(
        F.count("*").alias("trip_count"),
        F.avg("duration_minutes").alias("mean_minutes"),
    )
    ranked = top_n_per_key(
        routes, group_keys, [F.desc("trip_count"), *ROUTE_KEY], limit
    )
    for prefix in ("start", "end"):
        station_names = stations.selectExpr(
            f"station_id as {prefix}_station_id", f"station_name as {prefix}_name"
        )
        ranked = ranked.join(station_names, f"{prefix}_station_id", "left")
    return ranked.select(
        *group_keys,
        "place",
        *ROUTE_KEY,
        "start_name",
        "end_name",
        "trip_count",
        "mean_minutes",
    )


def build_route_sketches(fact: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of routes per region and month, for ``ROUTE_SKETCHES``."""
    sketch = F.hll_sketch_agg(F.xxhash64(*ROUTE_KEY), _SKETCH_BITS)
    return (
        _filter_trips_with_route(fact)
        .groupBy(*ROUTE_SKETCHES.keys)
        .agg(F.count("*").alias("trip_count"), sketch.alias("routes"))
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per region and month, with a regional rollup as period ``all``."""
    periods = sketches.withColumn(
        "period", F.explode(F.array("trip_month", F.lit("all")))
    )
    return periods.groupBy("region", "period").agg(
        F.sum("trip_count").alias("trip_count"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("route_estimate"),
    )


def _filter_trips_with_route(fact: DataFrame) -> DataFrame:
    return fact.filter("start_station_id is not null and end_station_id is not null")
