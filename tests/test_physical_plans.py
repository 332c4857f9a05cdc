"""Check physical plans for the optimizations that keep jobs fast on large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import bronze, trip, values
from tripflow.operators import communities, graph, joins
from tripflow.operators.asof import asof_join
from tripflow.plans.dimensions import with_station_versions
from tripflow.plans.silver import clean_trips, load_silver, read_silver
from tripflow.queries.catalog import QUERIES
from tripflow.queries.inputs import Inputs
from tripflow.reports.feed import filter_polls_with_counts, diff_consecutive_polls
from tripflow.sources import parquet
from tripflow.workspace import materialize

REPORTS_WITH_JOINS = [
    "availability_vs_demand",
    "bridge_match_rate",
    "busiest_start_stations",
    "chronic_shortage",
    "data_test_failures",
    "empty_station_grid",
    "lowest_availability_now",
    "misfiled_region_audit",
    "station_position_jitter",
    "top_routes",
    "trip_start_availability",
    "trips_station_as_of",
    "unbridged_stations",
]


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def inputs(spark, folders, configure) -> Inputs:
    configure("spark.sql.maxMetadataStringLength", "1000")
    return Inputs(spark, folders["sample"])


def test_clean_trips_partially_deduplicates_before_single_shuffle(inputs, plan):
    after_shuffle, before_shuffle = plan(
        clean_trips(inputs.table("trips_bronze"))
    ).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert re.search("WindowGroupLimit.*Final", after_shuffle)


def test_single_station_timeline_is_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    polls_df = spark.range(200_000).selectExpr(
        "'hub' as station_id", "id * 30 as fetched_at", "1 as num_bikes_available"
    )
    partition_sizes = values(
        diff_consecutive_polls(polls_df)
        .selectExpr("spark_partition_id() as task")
        .groupBy("task")
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 199_999
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_report_prunes_columns_and_pushes_down_date_filter(spark, inputs, plan):
    physical_plan = plan(QUERIES["hour_day_pivot"](spark, inputs.folder))
    assert (
        "struct<ride_id:string,started_at:timestamp_ntz,ended_at:timestamp_ntz,source_month:string>"
        in physical_plan
    )
    assert "LessThan(started_at,2026-05-26" in physical_plan


def test_read_silver_prunes_partitions_by_month(spark, lake, plan):
    load_silver(lake, bronze(spark, trip("R")))
    assert re.search(
        r"PartitionFilters: \[.*source_month#\d+ = 202605",
        plan(read_silver(lake, "202605")),
    )


def test_message_is_parsed_once_across_multiple_filters(inputs, plan):
    assert (
        plan(filter_polls_with_counts(inputs.readings())).count(
            "StructField(num_bikes_available"
        )
        == 1
    )


def test_only_small_payload_tables_are_shuffled_before_parsing(
    inputs, plan, monkeypatch
):
    assert ("Exchange" in plan(inputs.readings())) == (
        inputs.spark.sparkContext.defaultParallelism > 1
    )
    monkeypatch.setattr(parquet, "_SMALLEST_SPLIT_BYTES", 1)
    assert "Exchange" not in plan(inputs.readings())


@pytest.mark.parametrize("name", REPORTS_WITH_JOINS)
def test_report_requires_no_broadcast_cross_join_or_python_udf(
    spark, inputs, plan, configure, monkeypatch, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas|Arrow",
        plan(QUERIES[name](spark, inputs.folder)),
    )


def test_asof_join_spreads_hot_key_in_one_time_bucket_across_partitions(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    trips_df = spark.range(9000).selectExpr(
        "id", "'hub' as key", "timestamp_seconds(id % 600) as at"
    )
    matched_df = asof_join(
        trips_df, "at", trips_df.limit(1), "at", "key", 1800, F.struct("id")
    )
    partition_sizes = values(
        matched_df.selectExpr("spark_partition_id() as task").groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 9000 / 2


def test_skewed_community_and_zone_lookups_use_salted_joins(spark, plan, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    plans = []
    for module in (communities, graph):

        def record_plan(df, label, original=module.materialize_measured, **metrics):
            plans.append(plan(df))
            return original(df, label, **metrics)

        monkeypatch.setattr(module, "materialize_measured", record_plan)
    star_edges_df = spark.range(30).selectExpr(
        "id as src", "if(id = 0, 1L, 0L) as dst", "1L as weight"
    )
    graph.mutual_tree_components(star_edges_df)
    communities.louvain(graph.symmetrize_edges(star_edges_df.where("src > 0")))
    join_keys = re.findall(r"Join \[[^]]*]", "".join(plans))
    assert all("_salt" in keys for keys in join_keys)
    assert all(any(key in keys for keys in join_keys) for key in ("ahead", "target"))


def test_aqe_splits_skewed_partitions_in_station_version_join(spark, plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    columns = {name: F.lit(value) for name, value in trip("R").items()} | {
        "ride_id": F.expr("md5(string(id))")
    }
    trips_df = with_station_versions(
        materialize(
            spark.range(0, 40_000, numPartitions=8).withColumns(columns), "trips"
        )
    )
    assert len(trips_df.toArrow()) == 40_000
    assert plan(trips_df).count("skew=true") == 2


def test_semi_join_applies_bloom_filter_when_keys_exceed_broadcast_limit(
    spark, plan, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    stored_df, keys_df = (
        spark.range(*bounds).selectExpr("string(id) as ride_id")
        for bounds in ((300_000,), (299_900, 301_900))
    )
    matched_df = joins.semi_join(
        stored_df, keys_df, keys_df.agg(joins.estimate_memory_size(keys_df)).first()[0]
    )
    assert re.search(
        "SortMergeJoin.*Exchange.*BroadcastHashJoin", plan(matched_df), re.S
    )
    assert matched_df.count() == 100
    assert 100 <= joins._apply_bloom_filter(stored_df, keys_df, 2000).count() < 400
