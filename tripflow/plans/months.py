"""Helpers for delivery months in ``YYYYMM`` format."""

import re
from datetime import date, timedelta

from pyspark.sql import DataFrame

MONTH_PATTERN = "[0-9]{4}(?:0[1-9]|1[0-2])"


def checked_month(month: str) -> str:
    if not isinstance(month, str) or not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"a month is written YYYYMM, not {month!r}")
    return month


def resolve_month(month: str | None = None, interval_start: date | None = None) -> str:
    """Return the requested month, defaulting to the month in which the scheduled interval starts."""
    if month is None and interval_start is not None:
        return f"{interval_start.year:04d}{interval_start.month:02d}"
    return checked_month(month)


def previous_month_start(today: date) -> date:
    """Return the start date of the latest complete monthly interval."""
    return (today.replace(day=1) - timedelta(days=1)).replace(day=1)


def list_source_months(df: DataFrame) -> list[str]:
    """Return the distinct ``source_month`` values in ascending order."""
    return sorted(month for (month,) in df.select("source_month").distinct().collect())
