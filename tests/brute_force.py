"""Brute-force reference implementations for queries SQL can't express. ``check_<query>`` validates a result."""

import hashlib
import io
import math
import zipfile
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from duckdb import DuckDBPyConnection

from tests.builders import sort_nulls_last, rows, table, values
from tests.comparing import assert_same_table
from tripflow.queries.crosscheck import prepend_ctes, load_sql
from tripflow.schemas import CSV_LINE


def haversine_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lng_a), (lat_b, lng_b) = np.radians(a), np.radians(b)
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
    )


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> dict[object, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def page_rank(weights: dict[tuple, int]) -> dict[object, float]:
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.array(
        [[weights.get((a, b), 0) for b in nodes] for a in nodes], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions = 0.85 * transitions / transitions.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 512)[0]))


def modularity(weights: dict[tuple, int], membership: dict) -> float:
    total_weight = sum(weights.values())
    degrees = Counter()
    for edge, weight in weights.items():
        for node in edge:
            degrees[membership[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if membership[a] == membership[b]
    )
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )


def check_archive_ingest_bronze(result: pa.Table, conn: DuckDBPyConnection) -> None:
    extracted = _extract_archives(conn, _bronze_path).items()
    assert rows(result) == sorted(
        (path, archive, name, *_size_and_checksum(data))
        for path, (archive, name, data) in extracted
    )


def check_archive_extract_tree(result: pa.Table, conn: DuckDBPyConnection) -> None:
    def get_target_path(archive: str, month: str, name: str) -> str | None:
        is_safe_file = (
            not name.startswith("/")
            and not name.endswith("/")
            and ".." not in name.split("/")
        )
        return (
            f"{archive[:-4]}/{name}"
            if archive.endswith(".zip") and is_safe_file
            else None
        )

    extracted = _extract_archives(conn, get_target_path).items()
    assert rows(result) == sorted(
        (path, archive, *_size_and_checksum(data))
        for path, (archive, _, data) in extracted
    )


def check_monthly_delivery_gate(result: pa.Table, conn: DuckDBPyConnection) -> None:
    csv_counts = defaultdict(list)
    for path, month, content in conn.sql("from trip_archives").fetchall():
        region = "jc" if path.split("/")[-1].startswith("JC-") else "nyc"
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                csv_files = [
                    archive.read(m)
                    for m in archive.infolist()
                    if _bronze_path(path, month, m.filename)
                ]
            csv_counts[month, region].append(len(csv_files))
        except zipfile.BadZipFile:
            csv_counts[month, region].append(None)
    months = [int(month) for month, _ in csv_counts]
    expected = []
    for month in (
        str(n)
        for n in range(min(months, default=1), max(months, default=0) + 1)
        if 1 <= n % 100 <= 12
    ):
        readable = {
            region: [n for n in csv_counts[month, region] if n is not None]
            for region in ("jc", "nyc")
        }
        is_ready = all(readable.values()) and sum(map(sum, readable.values())) > 0
        for region, counts in readable.items():
            archive_count = len(csv_counts[month, region])
            expected.append(
                (
                    month,
                    region,
                    archive_count,
                    archive_count - len(counts),
                    sum(counts),
                    is_ready,
                )
            )
    assert rows(result) == expected


def check_monthly_batch_run(result: pa.Table, conn: DuckDBPyConnection) -> None:
    extracted = _extract_archives(conn, _bronze_path)
    lines = []
    expected = []
    for (month,) in conn.sql(
        "select distinct source_month from trip_archives order by 1"
    ).fetchall():
        files = {
            path: data
            for path, (_, _, data) in extracted.items()
            if path.startswith(_bronze_folder(month))
        }
        for path, data in files.items():
            lines += [
                (path, line_number, month, line.decode())
                for line_number, line in enumerate(data.splitlines())
            ]
        conn.from_arrow(table(CSV_LINE, lines)).create_view("trip_csv_lines")
        conn.from_arrow(
            conn.sql(load_sql("csv_union_by_name")).to_arrow_table()
        ).create_view("trips_bronze")
        counts_sql = f"""select
            (select count(*) from trips_bronze where source_month = '{month}'),
            (select count(*) from silver_trips where source_month = '{month}'),
            (select count(*) from fact_trips_incremental),
            (select count(*) from dim_station),
            (select (count(ride_id) < count(*))::int from fact_trips_incremental)"""
        expected.append(
            (
                month,
                len(files),
                *_run_query(conn, "fact_trips_incremental, dim_station", counts_sql)[0],
            )
        )
    assert rows(result) == expected


def check_fixture_export(result: pa.Table, conn: DuckDBPyConnection) -> None:
    sample = rows(result)
    assert len(set(sample)) == len(sample)
    assert set(sample) <= set(conn.sql(load_sql("silver_trips")).fetchall())
    assert Counter(rows(result, "region", "source_month")) == _expected_sample_sizes(
        conn
    )


def check_gold_from_sample(result: pa.Table, conn: DuckDBPyConnection) -> None:
    counts = dict(rows(result, "node_name", "row_count"))
    assert Counter(values(result, "node_kind")) == {"model": 4, "test": 6}
    assert (
        counts["stg_trips"]
        == counts["fact_trips"]
        == sum(_expected_sample_sizes(conn).values())
    )
    assert all(
        passed
        for name, passed in rows(result, "node_name", "passed")
        if not name.endswith("ride_id")
    )


def check_station_id_samples(result: pa.Table, conn: DuckDBPyConnection) -> None:
    for side, source in (("live", "availability_history"), ("batch", "dim_station")):
        source_rows = set(
            _run_query(
                conn, "dim_station", f"select '{side}', station_id from {source}"
            )
        )
        sampled_rows = [row for row in rows(result) if row[0] == side]
        assert (
            len(sampled_rows)
            == len(source_rows.intersection(sampled_rows))
            == min(10, len(source_rows))
        )


def check_duration_quantiles_approx(result: pa.Table, conn: DuckDBPyConnection) -> None:
    sql = "select region, trip_month, member_casual, list(duration_minutes) from delivered_facts group by all"
    groups = sort_nulls_last(_run_query(conn, "delivered_facts", sql))
    assert [row[:4] for row in rows(result)] == [
        (*key, len(durations)) for *key, durations in groups
    ]
    for row, (*_, durations) in zip(rows(result), groups):
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert estimate in durations
            assert (
                sum(minutes <= estimate for minutes in durations)
                >= (quantile - 0.005) * len(durations) - 1
            )
            assert (
                sum(minutes < estimate for minutes in durations)
                <= (quantile + 0.005) * len(durations) + 1
            )


def check_distinct_routes_approx(result: pa.Table, conn: DuckDBPyConnection) -> None:
    sql = """select region, coalesce(trip_month, 'all'), count(*), count(distinct (start_station_id, end_station_id))
        from delivered_facts where start_station_id is not null and end_station_id is not null
        group by region, rollup (trip_month)"""
    exact_counts = sorted(_run_query(conn, "delivered_facts", sql))
    assert rows(result) == [
        (*fields, pytest.approx(routes, rel=0.05, abs=2))
        for *fields, routes in exact_counts
    ]


def check_nearest_stocked_station(result: pa.Table, conn: DuckDBPyConnection) -> None:
    stations = _query_current_stations(conn)
    expected = []
    for station, bikes, origin in stations:
        if bikes == 0:
            stocked = [
                (haversine_m(origin, coords), neighbor, stock)
                for neighbor, stock, coords in stations
                if stock >= 5
            ]
            distance, neighbor, stock = min(
                (candidate for candidate in stocked if candidate[0] <= 1000),
                default=(None,) * 3,
            )
            expected.append((station, neighbor, stock, pytest.approx(distance)))
    assert rows(result) == expected


def check_empty_station_clusters(result: pa.Table, conn: DuckDBPyConnection) -> None:
    empty = {
        station: coords
        for station, bikes, coords in _query_current_stations(conn)
        if bikes == 0
    }
    clusters = find_connected_components(
        empty,
        [
            (a, b)
            for a, b in combinations(empty, 2)
            if haversine_m(empty[a], empty[b]) <= 500
        ],
    )
    assert rows(result) == sorted(
        (station, min(cluster), len(cluster)) for station, cluster in clusters.items()
    )


def check_dashboard_while_streaming(result: pa.Table, conn: DuckDBPyConnection) -> None:
    final_store_sql = prepend_ctes("""-- uses: rolling_availability_late_drop
        select * exclude (readings) from rolling_availability_late_drop
        union all from availability_history anti join rolling_availability_late_drop using (station_id, window_start)
        """)
    conn.from_arrow(conn.sql(final_store_sql).to_arrow_table()).create_view(
        "availability_history"
    )
    assert_same_table(
        result, conn.sql(load_sql("dashboard_live_refresh")).to_arrow_table()
    )


def check_station_flow_rank(result: pa.Table, conn: DuckDBPyConnection) -> None:
    edges = query_trip_edge_counts(conn)
    departures = Counter(a for a, _ in edges.elements())
    arrivals = Counter(b for _, b in edges.elements())
    expected_scores = page_rank(edges) if edges else {}
    assert rows(result) == [
        (
            station,
            pytest.approx(score, rel=0.01),
            departures[station],
            arrivals[station],
        )
        for station, score in expected_scores.items()
    ]
    assert sum(values(result, "score")) == pytest.approx(
        sum(expected_scores.values()), abs=1e-6
    )


def check_station_service_zones(result: pa.Table, conn: DuckDBPyConnection) -> None:
    traffic = defaultdict(Counter)
    for (a, b), trips in query_trip_edge_counts(conn).items():
        traffic[a][b] += trips
        traffic[b][a] += trips
    top_neighbors = {
        station: max(sorted(neighbors), key=neighbors.get)
        for station, neighbors in traffic.items()
    }
    zones = find_connected_components(top_neighbors, top_neighbors.items())
    assert rows(result) == sorted(
        (station, top_neighbors[station], min(zone), len(zone))
        for station, zone in zones.items()
    )


def check_station_communities(result: pa.Table, conn: DuckDBPyConnection) -> None:
    """Assert that each station is in exactly one community and no pairwise merge significantly improves modularity."""
    edges = query_trip_edge_counts(conn)
    membership = dict(rows(result, "station_id", "community_id"))
    components = find_connected_components(
        {station for edge in edges for station in edge}, membership.items()
    )
    assert rows(result) == sorted(
        (station, min(members), len(members)) for station, members in components.items()
    )
    for target_id, source_id in combinations(set(membership.values()), 2):
        merged = {
            station: target_id if community == source_id else community
            for station, community in membership.items()
        }
        assert modularity(edges, merged) <= modularity(edges, membership) + 0.005


def check_station_usage_clusters(result: pa.Table, conn: DuckDBPyConnection) -> None:
    sql = """select start_station_id, list(hour(started_at)) from delivered_facts
        where start_station_id is not null group by all having count(*) >= 20"""
    stations = sorted(_run_query(conn, "delivered_facts", sql))
    assert rows(result, "station_id", "trip_count") == [
        (station, len(hours)) for station, hours in stations
    ]
    if stations:
        profiles = np.array(
            [np.bincount(hours, minlength=24) / len(hours) for _, hours in stations]
        )
        _, _, labels, distances = map(np.array, zip(*rows(result)))
        assert list(dict.fromkeys(labels)) == [1, 2, 3]
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in (1, 2, 3)]
        )
        centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assert distances == pytest.approx(
            centroid_distances[np.arange(len(labels)), labels - 1]
        )
        assert np.mean(centroid_distances.argmin(axis=1) + 1 == labels) >= 0.95


def check_station_demand_forecast(result: pa.Table, conn: DuckDBPyConnection) -> None:
    departures = query_daily_departures(conn)
    cutoff_date = date(2026, 11, 16)
    stations = sorted({station for station, day in departures if day <= cutoff_date})
    forecast_keys = [
        (station, cutoff_date + timedelta(days=horizon))
        for station in stations
        for horizon in range(1, 15)
    ]
    assert rows(result, "station_id", "forecast_date", "actual_trips") == [
        (*key, departures[key]) for key in forecast_keys
    ]
    assert all(0 <= trips < math.inf for trips in values(result, "predicted_trips"))


def check_station_empty_forecast(result: pa.Table, conn: DuckDBPyConnection) -> None:
    examples = query_empty_station_examples(conn).filter("window_start >= '2026-11-01'")
    assert_same_table(result.drop_columns("probability"), examples.to_arrow_table())
    assert all(0 <= probability <= 1 for probability in values(result, "probability"))


def check_trip_duration_model(result: pa.Table, conn: DuckDBPyConnection) -> None:
    holdout_rides = query_typical_rides(conn, "started_at >= '2026-11-01'")
    assert rows(
        result, "source_month", "ride_id", "duration_minutes"
    ) == sort_nulls_last(holdout_rides)
    assert all(
        0 < minutes < math.inf for minutes in values(result, "predicted_minutes")
    )


def check_rebalancing_detector(result: pa.Table, conn: DuckDBPyConnection) -> None:
    deltas = _run_query(conn, "poll_steps", "from poll_steps where bike_change != 0")
    assert [row[:5] for row in rows(result)] == sorted(deltas)
    for probability, is_truck in rows(result, "truck_probability", "is_truck"):
        assert 0 <= probability <= 1 and is_truck == (probability > 0.5)


def query_trip_edge_counts(conn: DuckDBPyConnection) -> Counter:
    sql = "select start_station_id, end_station_id from delivered_facts where start_station_id != end_station_id"
    return Counter(_run_query(conn, "delivered_facts", sql))


def query_daily_departures(conn: DuckDBPyConnection) -> Counter:
    sql = "select start_station_id, start_date_key from delivered_facts where start_station_id is not null"
    return Counter(_run_query(conn, "delivered_facts", sql))


def query_empty_station_examples(conn: DuckDBPyConnection):
    return conn.sql(
        """
        select now.station_id, now.window_start, later.avg_bikes_available = 0 as empty_later
        from availability_history as now join availability_history as later
            on later.station_id = now.station_id and epoch(later.window_start) = epoch(now.window_start) + 900
        where now.avg_bikes_available is not null and later.avg_bikes_available is not null"""
    )


def query_typical_rides(conn: DuckDBPyConnection, condition: str) -> list[tuple]:
    sql = f"""select source_month, ride_id, date_diff('minute', started_at, ended_at) as minutes from silver_trips
        where {condition} and minutes between 1 and 80 and 0 not in (start_lat, start_lng, end_lat, end_lng)
          and greatest(abs(start_lat), abs(end_lat)) <= 90 and greatest(abs(start_lng), abs(end_lng)) <= 180"""
    return _run_query(conn, "silver_trips", sql)


def _run_query(conn: DuckDBPyConnection, cte_names: str, sql: str) -> list[tuple]:
    return conn.sql(prepend_ctes(f"-- uses: {cte_names}\n{sql}")).fetchall()


def _query_current_stations(conn: DuckDBPyConnection) -> list[tuple]:
    sql = "select station_id, avg_bikes_available as bikes, (lat, lng) from located_windows where is_newest"
    return sorted(_run_query(conn, "located_windows", f"{sql} and bikes is not null"))


def _expected_sample_sizes(conn: DuckDBPyConnection) -> dict[tuple, int]:
    strata = Counter(
        _run_query(
            conn, "silver_trips", "select region, source_month from silver_trips"
        )
    )
    return {stratum: min(size, 150) for stratum, size in strata.items()}


def _bronze_folder(month: str) -> str:
    return f"trips/{month[:4]}/{month[4:]}/"


def _bronze_path(archive: str, month: str, name: str) -> str | None:
    return (
        _bronze_folder(month) + name.split("/")[-1]
        if name.endswith(".csv") and "__MACOSX" not in name
        else None
    )


def _extract_archives(
    conn: DuckDBPyConnection, get_target_path: Callable[[str, str, str], str | None]
) -> dict[str, tuple]:
    """Extract the archives in path order, so later files overwrite earlier ones."""
    files = {}
    for path, month, content in sorted(conn.sql("from trip_archives").fetchall()):
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                entries = [
                    (get_target_path(path, month, member.filename), member)
                    for member in archive.infolist()
                ]
                files |= {
                    target: (path, member.filename, archive.read(member))
                    for target, member in entries
                    if target
                }
        except zipfile.BadZipFile:
            continue
    return files


def _size_and_checksum(data: bytes) -> tuple[int, str]:
    return len(data), hashlib.sha256(data).hexdigest()
