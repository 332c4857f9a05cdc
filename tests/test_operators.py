"""Test the operators against brute-force results, using random rows that cross block and bucket boundaries."""

from collections import Counter
from itertools import combinations, pairwise, product
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import make_df, make_timestamp, rows
from tripflow.functions.clock import DAY_SECONDS
from tripflow.operators import communities, graph, joins, sequences, spatial
from tripflow.operators.asof import asof_join
from tripflow.operators.communities import louvain

TIMELINE_SCHEMA = "key string, second long, value long"
EDGE_SCHEMA = "src long, dst long, weight long"


@pytest.fixture
def draw() -> Random:
    return Random(7)


@pytest.fixture
def timelines(draw) -> dict[str, list[tuple]]:
    """Generate rows per key with distinct timestamps near day boundaries, including before the epoch."""
    seconds = [
        day * DAY_SECONDS + offset
        for day in (-1, 0, 1, 2, 40)
        for offset in range(-120, 121, 30)
    ]
    return {
        key: [
            (key, second, draw.randrange(99))
            for second in sorted(draw.sample(seconds, 30))
        ]
        for key in "abc"
    }


@pytest.fixture(params=[joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "salted"])
def either_join(request, monkeypatch) -> None:
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", request.param)


def flatten_timelines(timelines: dict[str, list[tuple]]) -> list[tuple]:
    return [row for timeline in timelines.values() for row in timeline]


def group_nodes_by_label(node_labels: list[tuple]) -> set[frozenset]:
    return {
        frozenset(node for node, node_label in node_labels if node_label == label)
        for _, label in node_labels
    }


def generate_positions(
    rng: Random, count: int, spread: float
) -> list[tuple[float, float]]:
    """Generate random coordinates around a city, across the antimeridian and near a pole."""
    centres = rng.choices(
        [(40.7, -74.0), (-16.8, 180.0), (89.9, 10.0)], [4, 1, 1], k=count
    )
    return [
        (lat + rng.gauss(0, spread), (lng + rng.gauss(0, spread) + 180) % 360 - 180)
        for lat, lng in centres
    ]


def test_lag_crosses_day_boundaries(spark, timelines):
    input_df = make_df(spark, TIMELINE_SCHEMA, flatten_timelines(timelines))
    result_df = sequences.with_lag_within_gap(
        input_df, "key", "second", 60, "value", "was"
    )
    pairs = [pair for timeline in timelines.values() for pair in pairwise(timeline)]
    assert rows(result_df) == [
        (*row, previous[2]) for previous, row in pairs if row[1] - previous[1] <= 60
    ]


def test_running_max_and_min_cross_day_boundaries(spark, timelines):
    result_df = sequences.with_preceding_max(
        make_df(spark, TIMELINE_SCHEMA, flatten_timelines(timelines)),
        "key",
        "second",
        F.col("value"),
        "max",
    )
    result_df = sequences.with_following_min(
        result_df, "key", "second", F.col("value"), "min"
    )
    assert rows(result_df) == [
        (
            *row,
            max((v for *_, v in timeline[:index]), default=None),
            min((v for *_, v in timeline[index + 1 :]), default=None),
        )
        for timeline in timelines.values()
        for index, row in enumerate(timeline)
    ]


def test_longest_gap_can_span_multiple_days(spark, timelines):
    input_df = make_df(
        spark, TIMELINE_SCHEMA, flatten_timelines(timelines) * 2 + [("lone", 5, 0)]
    )
    expected = [
        (key, 30, max(b[1] - a[1] for a, b in pairwise(timeline)))
        for key, timeline in timelines.items()
    ]
    assert rows(sequences.longest_gaps(input_df, "key", "second")) == [
        *expected,
        ("lone", 1, None),
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_lookup_join_keeps_all_matches_and_spreads_hot_key_across_partitions(
    spark, monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(0, 900, numPartitions=4).selectExpr(
        "id", "array('hub', 'hub', 'unknown')[id % 3] as key"
    )
    joined_df = joins.join_lookup(
        skewed_df,
        make_df(spark, "key string, name string", [("hub", "Hub"), (None, "")]),
        "key",
    )
    result = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert rows(result, "id", "name") == [
        (row_id, "Hub") for row_id in range(900) if row_id % 3 < 2
    ]
    assert max(Counter(rows(result, "task")).values()) < 300


def test_large_lookup_replicates_only_hot_keys(spark, monkeypatch):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id < 20000, id, 0L) as key")
    lookup_df = spark.range(20_000).selectExpr("id as key", "-id as value")
    key_counts_per_join = []
    original_join = type(skewed_df).join

    def spy_on_join(left_df, right_df, *args):
        key_counts_per_join.append(Counter(rows(right_df, "key")))
        return original_join(left_df, right_df, *args)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(type(skewed_df), "join", spy_on_join)
    assert (
        joins.join_lookup(skewed_df, lookup_df, "key").filter("value = -key").count()
        == 30_000
    )
    [key_counts] = key_counts_per_join
    assert key_counts[(0,)] > 1 and key_counts.total() < 2 * 20_000


@pytest.mark.parametrize("kinds", [("int", "long"), ("long", "int")], ids="-".join)
def test_skewed_join_handles_null_duplicate_and_mixed_type_keys(spark, kinds):
    left_rows = list(enumerate([1] * 60 + [2, 3, None]))
    skewed_df = make_df(spark, f"id long, key {kinds[0]}", left_rows)
    lookup_df = make_df(
        spark,
        f"key {kinds[1]}, name string",
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")],
    )
    names_by_key = {1: ["a", "b"], 2: ["c"]}
    lookup_bytes = joins.MAX_BROADCAST_BYTES + 1
    joined_df = joins.join_skewed(skewed_df, lookup_df, ["key"], lookup_bytes, "left")
    assert rows(joined_df, "id", "name") == [
        (row_id, name)
        for row_id, key in left_rows
        for name in names_by_key.get(key, [None])
    ]
    assert joins.join_skewed(
        skewed_df.limit(0), lookup_df, ["key"], lookup_bytes, "left"
    ).isEmpty()


def test_asof_join_matches_across_day_boundaries(spark, timelines):
    input_df = make_df(spark, TIMELINE_SCHEMA, flatten_timelines(timelines)).withColumn(
        "at", F.timestamp_seconds("second")
    )
    matched_df = asof_join(
        input_df, "at", input_df, "at", "key", 1800, F.struct("value")
    )
    assert rows(matched_df.select("key", "second", "match.value")) == [
        (
            key,
            second,
            min(
                value
                for _, candidate_second, value in timelines[key]
                if 0 <= second - candidate_second <= 1800
            ),
        )
        for key, second, _ in flatten_timelines(timelines)
    ]


def test_asof_join_tolerance_bounds_are_inclusive(spark, draw, either_join):
    def generate_events(count: int) -> list[tuple]:
        return [
            (
                row_id,
                draw.choice(["a", "b", None]),
                make_timestamp(draw.randrange(0, 400, 5)),
            )
            for row_id in range(count)
        ]

    left_rows = generate_events(300)
    right_rows = generate_events(40)
    matched_df = asof_join(
        rows=make_df(spark, "id long, key string, asked_at timestamp", left_rows),
        asked_at="asked_at",
        candidates=make_df(
            spark, "offer long, key string, known_at timestamp", right_rows
        ),
        known_at="known_at",
        key="key",
        tolerance_seconds=20,
        match=F.struct("offer"),
    )
    min_match_by_id = {}
    for (left_id, left_key, left_ts), (right_id, right_key, right_ts) in product(
        left_rows, right_rows
    ):
        if (
            left_key
            and right_key == left_key
            and 0 <= (left_ts - right_ts).total_seconds() <= 20
        ):
            min_match_by_id.setdefault(left_id, right_id)
    assert rows(matched_df.select("id", "match.offer")) == list(min_match_by_id.items())


@pytest.mark.parametrize("spread", [0.02, 0.0002], ids=["sparse", "crowded"])
def test_nearest_site_join_matches_brute_force(spark, draw, spread):
    origins, sites = generate_positions(draw, 60, 0.01) + generate_positions(
        draw, 20, spread
    ), generate_positions(draw, 300, spread)
    sites = list(enumerate(sites + sites[:50]))
    result_df = spatial.join_nearest_within_radius(
        make_df(spark, "lat double, lng double", origins),
        make_df(
            spark,
            "site long, lat double, lng double",
            [(site, *position) for site, position in sites],
        ),
        radius_m=1000,
    )
    nearest = {
        origin: min(
            (brute_force.haversine_m(origin, position), site)
            for site, position in sites
        )
        for origin in origins
    }
    assert rows(result_df) == [
        (
            (*origin, site, pytest.approx(distance))
            if distance <= 1000
            else (*origin, None, None)
        )
        for origin, (distance, site) in sorted(nearest.items())
    ]


def test_radius_clustering_matches_brute_force_with_dense_hotspots(spark, draw):
    points = generate_positions(draw, 300, 0.02) + generate_positions(draw, 150, 0.0001)
    result_df = spatial.cluster_within_radius(
        make_df(spark, "lat double, lng double", points), radius_m=500
    )
    point_labels = [
        ((lat, lng), label)
        for lat, lng, label in rows(
            result_df.withColumn("component", F.to_json("component"))
        )
    ]
    edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if brute_force.haversine_m(a, b) <= 500
    ]
    assert group_nodes_by_label(point_labels) == set(
        brute_force.find_connected_components(points, edges).values()
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, draw):
    edges = [
        *pairwise(range(150)),
        *((150, leaf) for leaf in range(151, 300)),
        (300, 300),
    ]
    edges += [(draw.randrange(301, 400), draw.randrange(301, 400)) for _ in range(45)]
    result_df = graph.connected_components(
        spark.range(400), "id", make_df(spark, "src long, dst long", edges)
    )
    assert group_nodes_by_label(rows(result_df, "id", "component")) == set(
        brute_force.find_connected_components(range(400), edges).values()
    )


def test_mutual_tree_components_resolves_long_chains_to_root_pair(spark, either_join):
    edges = [*pairwise(range(40)), (39, 38), (50, 51), (51, 50), (52, 50), (49, 52)]
    result_df = graph.mutual_tree_components(
        make_df(spark, "src long, dst long", edges)
    )
    assert group_nodes_by_label(rows(result_df, "src", "component")) == {
        frozenset(range(40)),
        frozenset(range(49, 53)),
    }


def test_page_rank_is_within_tolerance_with_dangling_nodes_rank_sinks_and_hub(
    spark, draw
):
    edge_weights = Counter(
        (draw.randrange(30), draw.choice([0, draw.randrange(35)])) for _ in range(150)
    )
    edge_weights.update([(0, 40), (40, 41), (41, 40), *pairwise(range(50, 60))])
    result_df = graph.page_rank(
        make_df(
            spark,
            EDGE_SCHEMA,
            [(*edge, weight) for edge, weight in edge_weights.items()],
        )
    )
    assert dict(rows(result_df, "node", "score")) == pytest.approx(
        brute_force.page_rank(edge_weights), rel=0.008
    )


def test_louvain_recovers_planted_communities(spark, draw, either_join):
    edge_probabilities = {
        (a, b): 0.6 if a // 15 == b // 15 else 0.02
        for a, b in combinations(range(75), 2)
    }
    edges = [
        (*edge, draw.randint(1, 3))
        for edge, probability in edge_probabilities.items()
        if draw.random() < probability
    ]
    assignments = rows(
        louvain(graph.symmetrize_edges(make_df(spark, EDGE_SCHEMA, edges))),
        "node",
        "community",
    )
    assert group_nodes_by_label(assignments) == {
        frozenset(range(start, start + 15)) for start in range(0, 75, 15)
    }


def test_louvain_iterates_while_modularity_improves_and_cleans_up_checkpoints(
    spark, monkeypatch
):
    sweep_indices = []
    original_sweep = communities._sweep

    def simulate_slow_convergence(*args):
        sweep_indices.append(args[-1])
        return original_sweep(*args).withColumns(
            {"fit": F.lit(min(sweep_indices[-1], 14) - 20.0), "gain": F.lit(1.0)}
        )

    def list_sweep_checkpoints() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/sweep-*"))

    monkeypatch.setattr(communities, "_sweep", simulate_slow_convergence)
    checkpoints_before = list_sweep_checkpoints()
    louvain(graph.symmetrize_edges(make_df(spark, EDGE_SCHEMA, [(1, 2, 1)])))
    assert sweep_indices == list(range(17))
    assert len(list_sweep_checkpoints() - checkpoints_before) <= 2
