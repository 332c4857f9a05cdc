"""CSV read and write tests. The malformed lines are synthetic and deliberately corrupted."""

import csv
import re
from dataclasses import replace
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    CSV_HEADER,
    csv_line,
    make_csv_text,
    make_df,
    rows,
    trip,
    values,
    parse_local_time,
)
from tripflow.functions.csv_text import split_fields, cast_field
from tripflow.operators import joins
from tripflow.plans.bronze import (
    REJECTED_LINES,
    list_landed_files,
    quarantine_rejected_lines,
)
from tripflow.schemas import DOUBLE, TRIP, TIMESTAMP_NTZ
from tripflow.sinks.files import write_csv_parts
from tripflow.sources.csv_files import CsvFiles


def write_landing_files(lake, files: dict[str, str]) -> CsvFiles:
    folder = Path(lake.bronze, "trips/2026/05")
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return list_landed_files(lake, "202605")


def parse_csv_line_strictly(line: str) -> list[str] | None:
    """Return the fields from ``csv.reader``, or None if no valid quoting of them reproduces the line."""
    fields = next(csv.reader([line]))
    quoting_variants = [
        ['"' + text.replace('"', '""') + '"'] + ([] if {*text} & {*',"'} else [text])
        for text in fields
    ]
    return fields if line in map(",".join, product(*quoting_variants)) else None


def test_split_fields_matches_strict_parser_on_all_short_lines(spark):
    lines = sorted(
        "".join(chars)
        for length in range(1, 8)
        for chars in product(',"\\', repeat=length)
    )
    input_df = make_df(spark, "line string", [(line,) for line in lines])
    assert rows(input_df.withColumn("fields", split_fields(input_df.line))) == [
        (line, parse_csv_line_strictly(line)) for line in lines
    ]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            TIMESTAMP_NTZ,
            {
                "2026-10-04 02:15:00": parse_local_time("2026-10-04 02:15"),
                "2026-05-04 10:00:00.5": parse_local_time("2026-05-04 10:00:00.5"),
            },
            [
                "",
                "2026-05-04",
                "2026-05-04T10:00:00",
                "2026-02-30 10:00:00",
                "2026-05-04 24:00:00",
                "now",
            ],
        ),
        (
            DOUBLE,
            {"-74.01": -74.01, "0": 0.0},
            ["", "NaN", "Infinity", "1e3", "1d", " 1", "40,7", "-"],
        ),
    ],
    ids=["times", "numbers"],
)
def test_unparseable_values_are_cast_to_null(spark, kind, readable, unreadable):
    input_df = make_df(
        spark, "text string", [(text,) for text in [*readable, *unreadable]]
    )
    assert dict(
        rows(input_df.withColumn("value", cast_field(input_df.text, kind)))
    ) == readable | dict.fromkeys(unreadable)


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_columns_resolve_by_name_with_or_without_header_broadcast(
    lake, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    reversed_columns = TRIP.names[::-1]
    files = {
        "plain.csv": make_csv_text(trip("R1", start_station_id="2041.10")),
        "back wards.csv": f"{','.join(reversed_columns)}\r\n{csv_line(trip('R2', member_casual='casual'), reversed_columns)}",
        "_other.csv": "note,ride_id,ride_id\nhello,R3,ignored\n",
    }
    trips_df = write_landing_files(lake, files).parse(TRIP).accepted
    assert rows(
        trips_df, "ride_id", "start_station_id", "member_casual", "source_file"
    ) == [
        ("R1", "2041.10", "member", "trips/2026/05/plain.csv"),
        ("R2", "A", "casual", "trips/2026/05/back wards.csv"),
        ("R3", None, None, "trips/2026/05/_other.csv"),
    ]


@pytest.mark.parametrize("plain", [0, 40])
def test_special_file_names_add_one_scan_path_regardless_of_file_count(
    lake, capsys, plain
):
    names = [
        "_a.csv",
        ".b.csv",
        "10:30.csv",
        *(f"{number}.csv" for number in range(plain)),
    ]
    files = write_landing_files(
        lake, {name: make_csv_text(trip(name)) for name in names}
    )
    assert values(files.parse(TRIP).accepted, "ride_id") == sorted(names)
    files.lines.explain()
    assert re.findall(r"\((\d+) paths\)", capsys.readouterr().out) == ["1"] * (
        2 if plain else 1
    )


def test_large_file_is_split_across_partitions_without_losing_lines(lake, configure):
    configure("spark.sql.files.maxPartitionBytes", "4000")
    ride_ids = [f"R{number:03d}" for number in range(300)]
    files = write_landing_files(
        lake, {"long.csv": "\ufeff" + make_csv_text(*map(trip, ride_ids))}
    )
    assert values(files.parse(TRIP).accepted, "ride_id") == ride_ids
    assert files.lines.select(F.spark_partition_id()).distinct().count() > 4


def test_rejected_lines_are_quarantined_until_a_corrected_file_arrives(lake):
    parsed_lines = write_landing_files(
        lake,
        {
            "a.csv": make_csv_text(trip("R1"))
            + 'too,few\n\n \ntoo,few\n"open\n'
            + CSV_HEADER
        },
    ).parse(TRIP)
    assert (parsed_lines.accepted_count, values(parsed_lines.accepted, "ride_id")) == (
        2,
        ["R1", "ride_id"],
    )
    quarantine_rejected_lines(lake, parsed_lines)
    assert rows(lake.quarantine.read(REJECTED_LINES)) == [
        ("202605", "trips/2026/05/a.csv", "broken_quoting", '"open', 1),
        ("202605", "trips/2026/05/a.csv", "field_count", " ", 1),
        ("202605", "trips/2026/05/a.csv", "field_count", "too,few", 2),
    ]
    quarantine_rejected_lines(
        lake,
        write_landing_files(lake, {"a.csv": make_csv_text(trip("R1"))}).parse(TRIP),
    )
    assert rows(lake.quarantine.read(REJECTED_LINES)) == []


def test_missing_header_raises_instead_of_dropping_lines(lake):
    files = write_landing_files(lake, {"a.csv": make_csv_text(trip("R1"))})
    with pytest.raises(Exception, match="a.csv was not there"):
        replace(files, headers=files.headers.limit(0)).split().toArrow()


def test_large_file_is_written_in_parts_with_header_in_each(spark, tmp_path):
    lines = [("f", line_no, f"line {line_no}") for line_no in range(7, 0, -1)]
    write_csv_parts(
        make_df(spark, "file string, line_no long, line_text string", lines),
        str(tmp_path / "out"),
        3,
    )
    assert sorted(
        part.read_text().splitlines() for part in tmp_path.rglob("*.txt")
    ) == [
        ["line 1", "line 2"],
        ["line 1", "line 3", "line 4", "line 5"],
        ["line 1", "line 6", "line 7"],
    ]
