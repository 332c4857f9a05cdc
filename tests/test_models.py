"""Test that the models beat simple baselines on held-out data and have no target leakage."""

from datetime import timedelta
from random import Random
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import bronze, make_df, rows, trip, values
from tests.comparing import assert_same_table, connect_duckdb
from tripflow.models.demand import forecast_departures
from tripflow.models.duration import predict_durations
from tripflow.models.emptiness import forecast_empty_probability
from tripflow.models.rebalancing import (
    detect_rebalancing,
    fit_truck_params,
    pool_histogram_bins,
)
from tripflow.models.usage import cluster_stations_by_usage
from tripflow.queries import learning
from tripflow.queries.inputs import Inputs
from tripflow.queries.learning import HELD_OUT_FROM, LAST_DEMAND_TRAINING_DAY
from tripflow.schemas import SILVER_TRIP


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_demand_forecast_beats_zero_and_seasonal_naive_baselines(
    spark, folders, tables
):
    forecast = rows(learning.station_demand_forecast(spark, folders[tables]))
    departures = brute_force.query_daily_departures(connect_duckdb(folders[tables]))
    last_week = {
        day.weekday(): day
        for day in (LAST_DEMAND_TRAINING_DAY - timedelta(offset) for offset in range(7))
    }
    sse = sum((actual - predicted) ** 2 for _, _, actual, predicted in forecast)
    assert sse < sum(actual**2 for _, _, actual, _ in forecast)
    assert sse < sum(
        (actual - departures[station, last_week[day.weekday()]]) ** 2
        for station, day, actual, _ in forecast
    )


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_emptiness_forecast_beats_base_rate(spark, folders, tables):
    forecast = rows(
        learning.station_empty_forecast(spark, folders[tables]),
        "empty_later",
        "probability",
    )
    examples = brute_force.query_empty_station_examples(connect_duckdb(folders[tables]))
    base_rate = fmean(
        values(
            examples.filter("window_start < '2026-10-31 23:45:00'").to_arrow_table(),
            "empty_later",
        )
    )
    brier_score = fmean(
        (is_empty - probability) ** 2 for is_empty, probability in forecast
    )
    assert brier_score <= 0.7 * fmean(
        (is_empty - base_rate) ** 2 for is_empty, _ in forecast
    )


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_duration_model_beats_median_baseline(spark, folders, tables):
    predictions = rows(
        learning.trip_duration_model(spark, folders[tables]),
        "duration_minutes",
        "predicted_minutes",
    )
    training_rows = brute_force.query_typical_rides(
        connect_duckdb(folders[tables]), "started_at < '2026-11-01'"
    )
    median_minutes = median(minutes for *_, minutes in training_rows)
    mae = fmean(abs(actual - minutes) for actual, minutes in predictions)
    assert mae <= 0.8 * fmean(abs(actual - median_minutes) for actual, _ in predictions)


def test_demand_forecast_handles_six_week_gap_and_unseen_weekday(spark):
    offsets = [*(offset for offset in range(-120, -45) if offset % 7), *range(1, 15)]
    departures = [
        (station, LAST_DEMAND_TRAINING_DAY + timedelta(offset))
        for offset in offsets
        for station in "aaab" * 30
    ]
    isolated_departure = ("a", LAST_DEMAND_TRAINING_DAY - timedelta(1))
    fact_df = make_df(
        spark,
        "start_station_id string, start_date_key date",
        [*departures, isolated_departure],
    )
    forecast = rows(
        forecast_departures(fact_df, LAST_DEMAND_TRAINING_DAY),
        "actual_trips",
        "predicted_trips",
    )
    assert len(forecast) == 28 and all(
        predicted == pytest.approx(actual, rel=0.05) for actual, predicted in forecast
    )


def test_large_bike_changes_are_fitted_and_scored_without_clipping(spark):
    bins = rows(
        pool_histogram_bins(
            make_df(
                spark,
                "size long, bustle double, count long",
                [(499, 0.2, 500), (501, 0.2, 500)],
            )
        )
    )
    assert bins == [(500, pytest.approx(0.2), 1000)]
    assert fit_truck_params(bins).size == pytest.approx(500, rel=0.01)

    rng = Random(5)
    changes = [("hub", 1 + int(rng.expovariate(1 / 40))) for _ in range(20_000)] + [
        ("hub", 200),
        ("hub", 5000),
    ] * 20
    predictions_df = detect_rebalancing(
        make_df(spark, "station_id string, bike_change long", changes)
    )
    large_changes = rows(
        predictions_df.filter("bike_change in (200, 5000)"), "bike_change", "is_truck"
    )
    assert set(large_changes) == {(200, False), (5000, True)}


def test_demand_forecast_ignores_held_out_days(spark, folders):
    fact_df = Inputs(spark, folders["odd"]).fact("start_station_id", "start_date_key")
    training_df = fact_df.filter(F.col("start_date_key") <= LAST_DEMAND_TRAINING_DAY)
    forecasts = (
        forecast_departures(df, LAST_DEMAND_TRAINING_DAY).drop("actual_trips")
        for df in (fact_df, training_df)
    )
    assert_same_table(*(forecast_df.toArrow() for forecast_df in forecasts))


def test_emptiness_forecast_ignores_future_windows(spark, folders):
    windows_df = (
        Inputs(spark, folders["odd"])
        .windows()
        .filter("avg_bikes_available is not null")
    )
    is_known = F.col("window_start") <= HELD_OUT_FROM
    perturbed_df = windows_df.withColumn(
        "avg_bikes_available",
        F.when(is_known, windows_df.avg_bikes_available).otherwise(9.0),
    )
    baseline_df, result_df = (
        forecast_empty_probability(df, HELD_OUT_FROM).filter(is_known)
        for df in (windows_df, perturbed_df)
    )
    assert any(values(baseline_df, "empty_later"))
    assert_same_table(
        baseline_df.drop("empty_later").toArrow(),
        result_df.drop("empty_later").toArrow(),
    )


def test_duration_model_ignores_held_out_end_times(spark, folders):
    silver_df = Inputs(spark, folders["odd"]).silver(*SILVER_TRIP.names)
    holdout_start = HELD_OUT_FROM.date()

    def predict_with_fixed_duration(minutes: int):
        ended_at = f"if(date(started_at) < '{holdout_start}', ended_at, started_at + interval {minutes} minutes)"
        return predict_durations(
            silver_df.withColumn("ended_at", F.expr(ended_at)), holdout_start
        ).drop("duration_minutes")

    assert_same_table(
        predict_with_fixed_duration(5).toArrow(),
        predict_with_fixed_duration(50).toArrow(),
    )


def test_rebalancing_detection_beats_fixed_threshold_on_synthetic_data(spark):
    rng, changes = Random(3), []
    for second in range(20_000):
        station = "hub" if second % 3 == 0 else f"corner {second % 20}"
        by_truck, size = rng.random() < 0.02, 1
        while rng.random() < (0.6 if station == "hub" else 0.08):
            size += 1
        if by_truck:
            size = rng.randint(14, 25) if station == "hub" else rng.randint(4, 14)
        changes.append((station, second, size * rng.choice([-1, 1]), by_truck))
    input_df = make_df(
        spark,
        "station_id string, fetched_at long, bike_change long, by_truck boolean",
        changes,
    )
    predictions = rows(
        detect_rebalancing(input_df), "by_truck", "is_truck", "bike_change"
    )
    true_positives = sum(actual and predicted for actual, predicted, _ in predictions)
    assert true_positives >= 0.8 * sum(actual for actual, _, _ in predictions)
    assert true_positives >= 0.8 * sum(predicted for _, predicted, _ in predictions)
    error_count = sum(actual != predicted for actual, predicted, _ in predictions)
    assert (
        error_count
        < sum(actual != (abs(change) >= 5) for actual, _, change in predictions) / 2
    )


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [([8, 8, 17], [1, 1, 2]), ([17, 8, 12, 8, 17], [1, 2, 3, 2, 1])],
)
def test_few_distinct_usage_profiles_get_one_cluster_each(spark, hours, clusters):
    trips = [
        trip("R", f"2026-05-04 {hour:02d}:00", start_station_id=f"S{index}")
        for index, hour in enumerate(hours)
    ]
    result_df = cluster_stations_by_usage(bronze(spark, *trips), min_trips=1)
    assert rows(result_df) == [
        (f"S{index}", 1, cluster, 0.0) for index, cluster in enumerate(clusters)
    ]
