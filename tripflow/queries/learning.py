"""Graph analyses of the station network, and ML models evaluated on held-out dates."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripflow.models import demand, duration, emptiness, rebalancing, usage
from tripflow.queries.inputs import Inputs
from tripflow.reports import feed, network
from tripflow.reports.routes import ROUTE_KEY
from tripflow.schemas import TRIP

LAST_DEMAND_TRAINING_DAY = date(2026, 11, 16)
HELD_OUT_FROM = datetime(2026, 11, 1, tzinfo=UTC)


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by PageRank, which estimates the long-run distribution of bikes without rebalancing."""
    return network.flow_rank(Inputs(spark, data_dir).fact(*ROUTE_KEY))


def station_service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into service zones whose trips mostly stay within the zone."""
    return network.service_zones(Inputs(spark, data_dir).fact(*ROUTE_KEY))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities with more internal trips than expected from their trip volumes."""
    return network.detect_communities(Inputs(spark, data_dir).fact(*ROUTE_KEY))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by their hourly departure profiles."""
    return usage.cluster_stations_by_usage(
        Inputs(spark, data_dir).fact("start_station_id", "started_at")
    )


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's daily departures for the last two weeks of the season."""
    fact = Inputs(spark, data_dir).fact("start_station_id", "start_date_key")
    return demand.forecast_departures(fact, LAST_DEMAND_TRAINING_DAY)


def station_empty_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each November window, predict the probability that the station is empty 15 minutes later."""
    return emptiness.forecast_empty_probability(
        Inputs(spark, data_dir).windows(), HELD_OUT_FROM
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict November trip durations with a model trained on all earlier trips."""
    return duration.predict_durations(
        Inputs(spark, data_dir).silver(*TRIP.names, "source_month"),
        HELD_OUT_FROM.date(),
    )


def rebalancing_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bike count change as truck rebalancing or rider activity, using the station's baseline."""
    return rebalancing.detect_rebalancing(
        feed.poll_steps(Inputs(spark, data_dir).readings())
    )
