"""Short-term forecast of the probability that a station is empty, based on historical rates.

The estimate for a station at a stock level is its own rate, shrunk towards the rate of all stations
at that level, which in turn is shrunk towards the overall rate. Training is a single aggregation.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.plans.live_store import WINDOW_KEY, is_empty
from tripflow.workspace import materialize

# Availability is capped at this many bikes and binned into stock levels of half a bike.
# That gives at most 35 levels, which bounds the size of the broadcast table.
MAX_BIKE_LEVEL = 16
# Sample counts at which the observed rate of a level or a station has the same weight as its prior.
LEVEL_PRIOR_WEIGHT = 2
STATION_PRIOR_WEIGHT = 150


def forecast_empty_probability(
    windows: DataFrame, cutoff: datetime, horizon_minutes: int = 15
) -> DataFrame:
    """Train on outcomes known before ``cutoff`` and return a ``probability`` for each window at or after it.

    Only windows with a known outcome, ``empty_later``, are returned, so the result is a backtest.
    """
    horizon = F.expr(f"interval {int(horizon_minutes)} minutes")
    observed = windows.filter(F.col("avg_bikes_available").isNotNull())
    forecast_origin = (F.col("window_start") - horizon).alias("window_start")
    outcomes = observed.select(
        "station_id", forecast_origin, is_empty().alias("empty_later")
    )
    level = F.ceil(
        F.greatest(F.least("avg_bikes_available", F.lit(MAX_BIKE_LEVEL)), F.lit(-1)) * 2
    )
    examples = observed.withColumn("level", level).join(
        outcomes.hint("merge"), list(WINDOW_KEY)
    )

    training = examples.filter(F.col("window_start") < F.lit(cutoff) - horizon).groupBy(
        "station_id", "level"
    )
    counts = materialize(
        training.agg(
            F.count("*").alias("seen"), F.count_if("empty_later").alias("emptied")
        ),
        "rates",
    )
    overall_rate = counts.agg(
        _smoothed_rate(F.sum("emptied"), F.sum("seen"), F.lit(0.5), 2)
    ).scalar()
    levels = counts.groupBy("level").agg(
        F.sum("seen").alias("level_seen"), F.sum("emptied").alias("level_emptied")
    )
    level_rate = _smoothed_rate(
        F.col("level_emptied"), F.col("level_seen"), overall_rate, LEVEL_PRIOR_WEIGHT
    )
    station_rate = _smoothed_rate(
        F.col("emptied"), F.col("seen"), level_rate, STATION_PRIOR_WEIGHT
    )
    return (
        examples.filter(F.col("window_start") >= cutoff)
        .join(F.broadcast(levels), "level", "left")
        .join(counts, ["station_id", "level"], "left")
        .select(*WINDOW_KEY, "empty_later", station_rate.alias("probability"))
    )


def _smoothed_rate(
    successes: Column, trials: Column, prior: Column, prior_weight: int
) -> Column:
    return (F.zeroifnull(successes) + prior * prior_weight) / (
        F.zeroifnull(trials) + prior_weight
    )
