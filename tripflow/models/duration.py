"""Trip duration model: a regression of log duration on log distance, bike type, rider type and start time.

Fitting in log space predicts the median duration, which keeps the absolute error small.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import is_weekend, minute_boundaries_between
from tripflow.reports.ridership import MAX_CHART_MINUTES, with_distance_km
from tripflow.workspace import materialize, materialize_measured

DEFAULT_DURATION_MINUTES = 10.0

_CATEGORICAL_FEATURES = ["rideable_type", "member_casual", "start_hour", "weekend"]
_NUMERIC_FEATURES = ["km", "log_km", "is_loop"]
_LOG_KM_STEP = 0.05


def predict_durations(silver: DataFrame, first_test_day: date) -> DataFrame:
    """Train on trips before ``first_test_day`` and return ``predicted_minutes`` for trips on or after it.

    Trips shorter than one minute or longer than ``MAX_CHART_MINUTES`` are excluded.
    """
    started_at = F.col("started_at")
    start_date = started_at.cast("date")
    trips = with_distance_km(silver).select(
        "source_month",
        "ride_id",
        "rideable_type",
        "member_casual",
        "km",
        F.hour(started_at).cast("string").alias("start_hour"),
        is_weekend(start_date).alias("weekend"),
        (start_date < first_test_day).alias("training"),
        minute_boundaries_between(started_at, F.col("ended_at")).alias(
            "duration_minutes"
        ),
    )
    trips, metrics = materialize_measured(
        trips.filter(F.col("duration_minutes").between(1, MAX_CHART_MINUTES)),
        "rides",
        training=F.count_if("training"),
    )
    trips = trips.withColumns(
        {
            "log_km": F.log(F.col("km") + 0.1),
            "is_loop": F.col("km") == 0,
            "label": F.log("duration_minutes"),
        }
    )
    test_df = trips.filter("not training")
    minutes = F.lit(DEFAULT_DURATION_MINUTES)
    if metrics["training"]:
        test_df = (
            _build_regression_pipeline()
            .fit(_aggregate_similar_trips(trips.filter("training")))
            .transform(test_df)
        )
        minutes = F.least(
            F.greatest(F.exp("prediction"), F.lit(1.0)), F.lit(float(MAX_CHART_MINUTES))
        )
    return test_df.select(
        "source_month",
        "ride_id",
        "duration_minutes",
        minutes.alias("predicted_minutes"),
    )


def _aggregate_similar_trips(trips: DataFrame) -> DataFrame:
    """Aggregate to one weighted row per category combination and distance bin, to bound the training set size."""
    grouped = trips.groupBy(
        *_CATEGORICAL_FEATURES,
        "is_loop",
        F.floor(F.col("log_km") / _LOG_KM_STEP).alias("length")
    )
    means = (F.avg(name).alias(name) for name in ("km", "log_km", "label"))
    return materialize(grouped.agg(*means, F.count("*").alias("rides")), "cells")


def _build_regression_pipeline() -> Pipeline:
    """Build the weighted linear regression pipeline.

    Feature hashing needs no fitting pass and handles unseen categories; the normal solver needs one pass.
    """
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=_CATEGORICAL_FEATURES, outputCol="categories", numFeatures=256
            ),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=1e-4, weightCol="rides"),
        ]
    )
