"""Synthetic edge-case input tables for the tests, including deliberately corrupted rows.

Values are sampled from small pools so that ties, duplicates, nulls and boundary values are frequent.
The data is skewed: one ride id and one live station each account for about a third of their table.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.builders import (
    BASE_EPOCH_SECONDS,
    csv_line,
    make_timestamp,
    make_feed_payload,
    make_status,
    table,
    parse_local_time,
    make_window_row,
    make_zip,
)
from tripflow.queries.inputs import TABLES
from tripflow.schemas import TRIP
from tripflow.sinks.files import LINES_PER_PART

STATION_CODES = [
    "2041.1",
    "2041.10",
    "7.00",
    "HUB",
    "hub",
    "HUB ",
    "",
    "Ü7",
    *(f"S{number}" for number in range(8)),
]
LIVE_STATION_IDS = [
    "1903998756008763591",
    "1903998756008763592",
    "",
    "ü ",
    *(f"live-{number}" for number in range(16)),
]
# The last two sort one way by code point and the other way in UTF-16.
STATION_NAMES = [
    None,
    "",
    "Ash St",
    "ash st",
    "Ash St ",
    'The "Pier", East',
    "Back\\slash\\",
    "x" * 320,
    "ﬀ",
    "😀",
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-12-31 23:58",
        "2026-03-08 01:59",
        "2026-04-30 23:59",
        "2026-05-23 00:00",
        "2026-05-25 23:59",
    ),
    *(
        "2026-05-27 23:59",
        "2026-05-30 08:00",
        "2026-06-06 12:00",
        "2026-06-30 23:59",
        "2026-07-15 17:30",
    ),
    *(
        "2026-10-04 02:10",
        "2026-11-01 00:59",
        "2026-11-01 01:58",
        "2026-11-16 23:59",
        "2026-11-30 23:59",
    ),
]
FILE_NAMES = [
    "rides_1.csv",
    "rides_3.csv",
    "JC-rides.csv",
    "jc rides.csv",
    "JC/100%+[a].csv",
    "_hidden.csv",
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "7",
    "<html>down</html>",
    '{"data": {"stations": [{"station_id": "a"',
]


def generate_tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    return {
        "trips_bronze": _generate_trips(rng, 900),
        "trip_csv_lines": _generate_csv_lines(rng),
        "trip_archives": _generate_archives(rng),
        "status_messages": _generate_messages(rng),
        "status_snapshots": _generate_status_snapshots(rng),
        "station_info_snapshots": _generate_information_snapshots(rng),
        "availability_history": _generate_windows(rng),
        "truck_stops": _generate_truck_stops(rng),
    }


def write(folder: Path, tables: dict[str, list]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(table(schema, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def _generate_position(rng: Random, code: str) -> tuple:
    lat = 40.7 + 0.0031 * STATION_CODES.index(code) ** 1.1
    lng = -74.0 + 0.0007 * (STATION_CODES.index(code) % 3)
    return rng.choices(
        [(lat, lng), (lat + 0.0001, lng), (0.0, 0.0), (91.0, lng)], [30, 4, 1, 1]
    )[0]


def _generate_trips(rng: Random, count: int) -> list[dict]:
    trips = []
    for _ in range(count):
        start = parse_local_time(rng.choice(EDGE_CASE_TIMESTAMPS)) + timedelta(
            seconds=rng.choice([0, 0, 59.999, 60, 120, 1860])
        )
        end = start + timedelta(
            seconds=rng.choice([-60, 0, 0.001, 1, 60, 120, 600, 4800, 4860, 3 * 86_400])
        )
        origin = rng.choice(["HUB", *rng.choices(STATION_CODES, k=2)])
        destination = rng.choice(STATION_CODES)
        fields = (
            rng.choice(["HOT", *(f"R{rng.randrange(400)}" for _ in range(2))]),
            rng.choice(["classic_bike", "electric_bike"]),
            *(
                start,
                end,
                rng.choice(STATION_NAMES),
                origin,
                rng.choice(STATION_NAMES),
                destination,
            ),
            *_generate_position(rng, origin),
            *_generate_position(rng, destination),
            rng.choice(["member", "member", "casual", "Member", "casual "]),
        )
        trip = {
            name: None if rng.random() < 0.04 else value
            for name, value in zip(TRIP.names, fields)
        }
        months = [
            month
            for month in ("202605", "202606", "202607")
            if month >= f"{start:%Y%m}"
        ] + ["202611"]
        trips.append(
            trip
            | {
                "source_file": rng.choice(FILE_NAMES),
                "source_month": rng.choice([months[0], *months]),
            }
        )
    near_duplicates = [
        trip | {rng.choice(TRIP.names[1:]): None}
        for trip in rng.sample(trips, count // 10)
    ]
    cross_file_duplicates = [
        trip | {"source_file": rng.choice(FILE_NAMES)}
        for trip in rng.sample(trips, count // 10)
    ]
    return near_duplicates + trips + cross_file_duplicates


def _generate_file_lines(rng: Random) -> list[str]:
    columns = rng.choice(
        [TRIP.names, TRIP.names[::-1], TRIP.names[1:], [*TRIP.names, "note", "ride_id"]]
    )
    quote_all = rng.random() < 0.3
    header = csv_line(dict(zip(columns, columns)), columns, quote_all)
    invalid_overrides = [
        {"started_at": "2026-02-30 10:00:00"},
        {"ended_at": "2026-05-04"},
        {"start_lat": "NaN"},
        {"note": 7},
    ]
    trips = _generate_trips(rng, 20)
    trips += [
        trip | override
        for trip, override in zip(trips, rng.sample(invalid_overrides, 2))
    ]
    lines = [csv_line(trip, columns, quote_all) for trip in trips]
    lines += [
        "",
        "  ",
        header,
        lines[0] + ",extra",
        "too,few",
        '"' + lines[1],
        "#" + lines[2],
    ]
    return [header, *rng.sample(lines, len(lines))]


def _generate_csv_lines(rng: Random) -> list[tuple]:
    """Generate CSV lines with sparse line numbers so that each file is restored in several parts."""
    files = {
        (f"{month}/{name}", month): _generate_file_lines(rng)
        for month in ("202605", "202606")
        for name in FILE_NAMES
    }
    files["only a header.csv", "202607"] = _generate_file_lines(rng)[:1]
    files["empty first line.csv", "202607"] = ["", *_generate_file_lines(rng)]
    return [
        (path, index * LINES_PER_PART // 20, month, line)
        for (path, month), lines in files.items()
        for index, line in reversed(list(enumerate(lines)))
    ]


def _generate_archives(rng: Random) -> list[tuple]:
    def generate_csv(line_ending: str = "\n") -> str:
        return line_ending.join(_generate_file_lines(rng)) + rng.choice(
            ["", line_ending]
        )

    ignored_members = [
        ("__MACOSX/._a.csv", "x"),
        ("old/", ""),
        ("A.CSV", generate_csv()),
        ("inner.zip", make_zip([("i.csv", "x")])),
    ]
    duplicate_members = [
        ("a.csv", generate_csv()),
        ("sub/a.csv", generate_csv()),
        ("b.csv", generate_csv()),
        ("b.csv", generate_csv("\r\n")),
    ]
    special_name_members = [
        (name, generate_csv())
        for name in (
            "../out.csv",
            "/top.csv",
            "JC 5%+ü[1].csv",
            ".dot.csv",
            "10:30.csv",
        )
    ]
    return [
        ("202604/cut off.zip", "202604", make_zip([("a.csv", generate_csv())])[:-30]),
        ("202605/a.zip", "202605", make_zip(duplicate_members + ignored_members)),
        (
            "202605/deep/b.zip",
            "202605",
            make_zip([("a.csv", generate_csv()), ("nothing.csv", "")]),
        ),
        ("202606/odd names.zip", "202606", make_zip(special_name_members)),
        ("202606/no members.zip", "202606", make_zip([])),
        ("202606/no bytes.zip", "202606", b""),
        ("202607/upper.ZIP", "202607", make_zip([("a.csv", generate_csv("\r\n"))])),
        ("202607/page.zip", "202607", b"<html>not found</html>"),
        ("JC-none.zip", "202605", make_zip([])),
        ("JC-202606/jc-lower.zip", "202606", make_zip([])),
        ("202607/JC-page.zip", "202607", b"<html>not found</html>"),
    ]


def _corrupt_fields(rng: Random, fields: dict) -> dict:
    """Return the fields, occasionally with one dropped, set to null or given an invalid value."""
    name = rng.choice(list(fields))
    random_value = rng.random()
    if random_value < 0.04:
        return {key: value for key, value in fields.items() if key != name}
    invalid_values = (
        [None, 12]
        if name == "station_id"
        else [None, 3.7, "3", True, -1, 2**70, [1], {"a": 1}]
    )
    return (
        fields | {name: rng.choice(invalid_values)} if random_value < 0.12 else fields
    )


def _generate_status(rng: Random, station_id: str, polled_at: int) -> dict:
    reported_at = polled_at - rng.choice(
        [0, 0, 0, 0, 1, 30, 60, 300, 900, -120, BASE_EPOCH_SECONDS + polled_at]
    )
    overrides = {
        "fetched_at": BASE_EPOCH_SECONDS + polled_at,
        "is_renting": rng.randrange(3),
        "num_docks_available": rng.randrange(9),
    }
    return _corrupt_fields(
        rng,
        make_status(
            station_id, rng.choice([0, 0, 0, 1, 4, 5, 6, 11]), reported_at, **overrides
        ),
    )


def _generate_messages(rng: Random) -> list[tuple]:
    records = []
    for offset in range(1500):
        polled_at = 30 * rng.randrange(-40, 20)
        station_id = rng.choice(
            [LIVE_STATION_IDS[0], *rng.choices(LIVE_STATION_IDS[:8], k=2)]
        )
        body = (
            rng.choice(MALFORMED_JSON)
            if rng.random() < 0.03
            else json.dumps(_generate_status(rng, station_id, polled_at))
        )
        arrived_at = make_timestamp(polled_at + rng.choice([0] * 8 + [45, 1200, 3600]))
        records.append(
            (
                station_id.encode(),
                None if body is None else body.encode(),
                offset % 3,
                50 + offset,
                arrived_at,
            )
        )
    return records


def _generate_status_snapshots(rng: Random) -> list[tuple]:
    payloads = [
        *MALFORMED_JSON,
        make_feed_payload(last_updated=BASE_EPOCH_SECONDS),
        make_feed_payload(make_status("live-1", 1, 0)),
    ]
    payloads.append(
        make_feed_payload(
            make_status("live-1", 1, 0), last_updated=str(BASE_EPOCH_SECONDS)
        )
    )
    payloads.append(
        make_feed_payload(
            None,
            5,
            "text",
            [1],
            make_status("live-1", 1, 0),
            last_updated=BASE_EPOCH_SECONDS,
        )
    )
    for polled_at in range(0, 480, 30):
        entries = [
            _generate_status(rng, station_id, polled_at)
            for station_id in rng.choices(LIVE_STATION_IDS, k=15)
        ]
        payloads.append(
            make_feed_payload(
                *entries, last_updated=BASE_EPOCH_SECONDS + polled_at, ttl=5
            )
        )
    return [
        (poll_id, make_timestamp(30 * poll_id), payload)
        for poll_id, payload in enumerate([*payloads, payloads[-1]])
    ]


def _generate_information_snapshots(rng: Random) -> list[tuple]:
    def generate_entry(station_id: str) -> dict:
        code = STATION_CODES[1:][LIVE_STATION_IDS.index(station_id) % 13]
        lat, lon = _generate_position(rng, code)
        short_name = rng.choices([code, None, "unknown"], [12, 1, 1])[0]
        return {
            "station_id": station_id,
            "short_name": short_name,
            "name": rng.choice(STATION_NAMES[:4]),
            "lat": lat,
            "lon": lon,
        }

    payloads = [
        make_feed_payload(*map(generate_entry, rng.sample(LIVE_STATION_IDS[:-1], 12)))
        for _ in range(14)
    ]
    payloads += [
        *MALFORMED_JSON,
        make_feed_payload(),
        make_feed_payload(generate_entry("live-1"), generate_entry("live-1")),
        make_feed_payload(generate_entry("live-2"), {}),
    ]
    return [
        (snapshot_id, make_timestamp(-20 * 86_400 * rng.randrange(6)), payload)
        for snapshot_id, payload in enumerate(payloads)
    ]


def _generate_windows(rng: Random) -> list[tuple]:
    """Generate windows in 1970, across the rollup cutoff and DST overlap, and into the topic's time range."""
    window_indexes = [
        -BASE_EPOCH_SECONDS // 300,
        *range(-870, -858),
        *range(-580, -570),
        *range(-520, -490),
        *range(-12, -2),
    ]
    means = [0.0] * 6 + [None, 0.1, 0.5, 2.5, -0.5, 5.0, 5.0, 17.25]
    station_ids = LIVE_STATION_IDS[:4] + LIVE_STATION_IDS[5:]
    random_windows = [
        make_window_row(station_id, index, rng.choice(means))
        for station_id in station_ids
        for index in window_indexes
    ]
    empty_station_windows = [
        make_window_row(LIVE_STATION_IDS[4], index, 0.0) for index in range(-870, -2)
    ]
    return [
        window for window in random_windows if rng.random() < 0.93
    ] + empty_station_windows


def _generate_truck_stops(rng: Random) -> list[tuple]:
    """Generate truck arrivals on and just before window boundaries, including some duplicates."""
    arrival_times = [
        None,
        *(
            make_timestamp(300 * index - seconds_early)
            for index in range(-522, -486)
            for seconds_early in (0, 0.000001, 100)
        ),
    ]
    value_pools = (
        [None, *LIVE_STATION_IDS],
        arrival_times,
        [None],
        [None, -3, 0, 1, 9],
    )
    stops = [tuple(map(rng.choice, value_pools)) for _ in range(400)]
    return [(stop_id, *stop) for stop_id, stop in enumerate(stops + stops[:40])]
