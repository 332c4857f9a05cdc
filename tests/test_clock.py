from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, rows, parse_local_time
from tripflow.functions import clock
from tripflow.plans.dimensions import build_dim_date
from tripflow.plans.live_store import windows_to_hours
from tripflow.plans.months import checked_month, previous_month_start, resolve_month

NEW_YORK = ZoneInfo(clock.LOCAL_ZONE)
DST_BOUNDARY_TIMES = [
    parse_local_time(day) + timedelta(minutes=30 * step, microseconds=offset_micros)
    for day in ("1969-12-31 12:00", "2026-03-08", "2026-10-04", "2026-11-01")
    for step in range(40)
    for offset_micros in (0, -1)
]


def test_duration_counts_minute_boundaries(spark):
    cases = [
        ("2026-05-04 10:00:59", "2026-05-04 10:01:00", 1),
        ("2026-05-04 10:00:01", "2026-05-04 10:00:59.999999", 0),
        ("2026-03-08 01:59:00", "2026-03-08 03:00:00", 61),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00", 1),
    ]
    cases_df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz, minutes long",
        [
            (parse_local_time(start), parse_local_time(end), minutes)
            for start, end, minutes in cases
        ],
    )
    assert rows(
        cases_df.withColumn(
            "minutes", clock.minute_boundaries_between(F.col("a"), F.col("b"))
        )
    ) == rows(cases_df)


def test_local_to_utc_conversion_matches_zoneinfo(spark):
    local_times_df = make_df(
        spark, "at timestamp_ntz", [(ts,) for ts in DST_BOUNDARY_TIMES]
    )
    result_df = local_times_df.select(
        "at",
        clock.to_instant(local_times_df.at).alias("utc"),
        clock.is_dst_gap_or_overlap(local_times_df.at).alias("doubtful"),
    )
    localized_times = {ts: ts.replace(tzinfo=NEW_YORK) for ts in DST_BOUNDARY_TIMES}
    assert rows(result_df) == sorted(
        (
            ts,
            localized.astimezone(UTC),
            localized.utcoffset() != localized.replace(fold=1).utcoffset(),
        )
        for ts, localized in localized_times.items()
    )


def test_formats_local_time_with_time_zone(spark):
    instants = sorted(ts.replace(tzinfo=UTC) for ts in DST_BOUNDARY_TIMES)
    input_df = make_df(spark, "at timestamp", [(ts,) for ts in [*instants, None]])
    expected = [
        (ts, f"{ts.astimezone(NEW_YORK):%Y-%m-%d %I:%M:%S %p %Z}") for ts in instants
    ]
    assert rows(input_df.withColumn("label", clock.format_local_time(input_df.at))) == [
        *expected,
        (None, "N/A"),
    ]


def test_windows_to_hours_rounds_half_even_to_one_decimal(spark):
    cases_df = make_df(
        spark,
        "windows long, hours double",
        [(0, 0.0), (1, 0.1), (3, 0.2), (9, 0.8), (15, 1.2)],
    )
    assert rows(
        cases_df.withColumn("hours", windows_to_hours(cases_df.windows))
    ) == rows(cases_df)


def test_dim_date_covers_every_day_with_sunday_as_zero(spark):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(2191)]
    expected = [
        (day, day.year, day.month, day.day, day.isoweekday() % 7, day.isoweekday() > 5)
        for day in days
    ]
    assert rows(build_dim_date(spark)) == expected


@pytest.mark.parametrize(
    "month",
    ["2026-05", "202613", "202600", "20265", "202605\n", "202605' or '1", None, 202605],
)
def test_rejects_malformed_month(month):
    with pytest.raises(ValueError, match="YYYYMM"):
        checked_month(month)


def test_month_defaults_to_interval_start_month():
    assert resolve_month(None, datetime(2026, 6, 1)) == "202606"
    assert resolve_month("202605", datetime(2026, 6, 1)) == "202605"
    assert previous_month_start(date(2027, 1, 6)) == date(2026, 12, 1)
