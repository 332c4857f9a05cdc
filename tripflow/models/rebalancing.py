"""Truck or riders? A mixture model of step sizes instead of a fixed threshold.

Riders change a count by a geometric number of bikes, and each station has its own ``bustle``: the
chance that one more rider falls into the same poll. It is read from the smallest steps, which trucks
hardly ever make. Trucks move a broad, negative binomial number of bikes, fitted to the whole network
by expectation maximisation. So six bikes may be ordinary at a hub, and four a truck at a quiet corner.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import join_lookup
from tripflow.workspace import materialize, materialize_measured

# The number of steps at which a station's own habits weigh as much as the network's.
PRIOR_STEPS = 50

_SIZE_BINS_PER_DOUBLING = 32
_TOLERANCE = 1e-8

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class TruckParams:
    """The share of steps that trucks make, and their mean size."""

    share: float = 0.02
    size: float = 10.0


def detect_rebalancing(steps: DataFrame) -> DataFrame:
    """Every step that changed a count, with the station's ``usual_change`` and a truck verdict."""
    sized = steps.filter("bike_change != 0").withColumn("size", F.abs("bike_change"))
    changes, network = materialize_measured(sized, "changes", **_small_step_counts())
    counted = changes.groupBy("station_id").agg(
        *(count.alias(name) for name, count in _small_step_counts().items())
    )
    estimates = (
        _shrink_to_prior(
            (network[part] + 1) / (network[whole] + 2), F.col(part), F.col(whole)
        )
        for part, whole in (("two_or_three", "one_or_two"), ("above_one", "steps"))
    )
    stations = counted.select("station_id", F.least(*estimates).alias("bustle"))
    histograms = materialize(
        changes.groupBy("station_id", "size").count().join(stations, "station_id"),
        "histograms",
    )
    trucks = fit_truck_params(pool_histogram_bins(histograms).collect())

    def truck_probability(share: Column) -> Column:
        return 1 / (
            1
            + F.exp(
                _rider_log_odds(
                    F.col("size"), F.col("bustle"), share, F.lit(trucks.size), F.log
                )
            )
        )

    truck_steps = F.sum(truck_probability(F.lit(trucks.share)) * F.col("count"))
    habits = histograms.groupBy("station_id", "bustle").agg(
        _shrink_to_prior(trucks.share, truck_steps, F.sum("count")).alias("truck_share")
    )
    return (
        join_lookup(changes, habits, "station_id")
        .withColumn("truck_probability", truck_probability(F.col("truck_share")))
        .selectExpr(
            *steps.columns, "1 / (1 - bustle) as usual_change", "truck_probability"
        )
        .withColumn("is_truck", F.col("truck_probability") > 0.5)
    )


def pool_histogram_bins(histograms: DataFrame) -> DataFrame:
    """The true mean size, mean bustle and count in each of a bounded number of bins, wider for larger sizes."""
    bins = F.floor(F.log2("size") * _SIZE_BINS_PER_DOUBLING).alias("size_bin"), F.round(
        "bustle", 2
    ).alias("bustle_bin")
    means = (
        F.expr(f"sum(double({name}) * count) / sum(count)")
        for name in ("size", "bustle")
    )
    return (
        histograms.groupBy(*bins)
        .agg(*means, F.sum("count"))
        .drop("size_bin", "bustle_bin")
    )


def fit_truck_params(histogram: Sequence[tuple[int, float, int]]) -> TruckParams:
    """Fit to rows of size, bustle and count. The defaults count as one step, so any input gives a fit."""
    sizes, bustles, counts = np.array(histogram, float).reshape(-1, 3).T
    prior = TruckParams()
    # Start at the size of the step that an average moved bike is part of, so that trucks begin in the tail.
    fit = TruckParams(size=max(prior.size, counts @ sizes**2 / (counts @ sizes + 1)))
    while True:
        odds = _rider_log_odds(sizes, bustles, fit.share, fit.size, np.log)
        by_trucks = counts * np.exp(-np.logaddexp(0, odds))
        last, fit = fit, TruckParams(
            share=float((by_trucks.sum() + prior.share) / (counts.sum() + 1)),
            size=float((by_trucks @ sizes + prior.size) / (by_trucks.sum() + 1)),
        )
        if all(
            math.isclose(new, old, rel_tol=_TOLERANCE)
            for new, old in zip(astuple(fit), astuple(last))
        ):
            return fit


def _small_step_counts() -> dict[str, Column]:
    """Two pairs of counts whose ratios estimate the bustle. Trucks inflate the second, but it stays below 1."""
    sizes = {
        "two_or_three": "in (2, 3)",
        "one_or_two": "in (1, 2)",
        "above_one": "> 1",
        "steps": "> 0",
    }
    return {
        name: F.expr(f"count_if(size {condition})") for name, condition in sizes.items()
    }


def _rider_log_odds(
    size: Numbers,
    bustle: Numbers,
    truck_share: float | Column,
    truck_size: float | Column,
    log: Callable,
) -> Numbers:
    """For arrays and columns alike, given the matching ``log``."""
    truck_ratio = (truck_size - 1) / (truck_size + 1)
    riders = log(1 - truck_share) + log(1 - bustle) + (size - 1) * log(bustle)
    trucks = (
        log(truck_share)
        + log(size)
        + 2 * log(1 - truck_ratio)
        + (size - 1) * log(truck_ratio)
    )
    return riders - trucks


def _shrink_to_prior(prior: float, total: Column, steps: Column) -> Column:
    return (total + prior * PRIOR_STEPS) / (steps + PRIOR_STEPS)
