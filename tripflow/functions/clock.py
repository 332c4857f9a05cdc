"""Date and time expressions for local trip timestamps (``TIMESTAMP_NTZ``) and the live feed's UTC instants.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts local timestamps near DST transitions. These helpers are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/New_York"
STANDARD_OFFSET_SECONDS = -5 * 3600
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_MIN_TIMESTAMP = "timestamp_ntz'0001-01-01 00:00:00'"
_MAX_EPOCH_SECONDS = 253_402_300_799
_SECONDS_DECIMAL_TYPE = "decimal(18,6)"


def year_month(local_ts: Column) -> Column:
    """Format a local timestamp or date as ``YYYYMM``."""
    day = local_ts.cast("date")
    return F.lpad((F.year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def day_of_week(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(day) - 1).cast("long")


def is_weekend(day: Column) -> Column:
    return day_of_week(day).isin(0, 6)


def hour_of_day(local_ts: Column) -> Column:
    return F.hour(local_ts).cast("long")


def minute_boundaries_between(start: Column, end: Column) -> Column:
    """Count the minute boundaries between two local timestamps: 10:00:59 to 10:01:00 gives 1."""
    return _minute_index(end) - _minute_index(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the difference between two local timestamps in fractional seconds."""
    return (end - start).cast(_SECONDS_DECIMAL_TYPE).cast("double")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to an instant, or null outside the years 1970 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(0, _MAX_EPOCH_SECONDS), seconds))


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def to_local_ntz(instant: Column) -> Column:
    """Convert an instant to a ``TIMESTAMP_NTZ`` in the local time zone."""
    return to_utc_ntz(F.from_utc_timestamp(instant, LOCAL_ZONE))


def to_instant(local_ts: Column) -> Column:
    """Convert a local timestamp to a UTC instant.

    A timestamp in a DST overlap resolves to the earlier instant; one in a DST gap uses the offset
    in effect before the transition.
    """
    return F.to_utc_timestamp(_interpret_as_utc(local_ts), LOCAL_ZONE)


def is_dst_gap_or_overlap(local_ts: Column) -> Column:
    """Return whether a local timestamp is nonexistent or ambiguous because of a DST transition."""
    local_as_utc = _interpret_as_utc(local_ts)
    instant = to_instant(local_ts)
    one_hour_later = F.timestamp_micros(
        F.unix_micros(instant) + HOUR_SECONDS * 1_000_000
    )
    is_gap = F.from_utc_timestamp(instant, LOCAL_ZONE) != local_as_utc
    is_overlap = F.from_utc_timestamp(one_hour_later, LOCAL_ZONE) == local_as_utc
    return is_gap | is_overlap


def format_local_time(instant: Column) -> Column:
    """Format an instant as local time, e.g. ``2026-11-02 07:05:00 AM EST``, or ``N/A`` for null."""
    local_ts = to_local_ntz(instant)
    offset = (local_ts - to_utc_ntz(instant)).cast("long")
    formatted = F.format_string(
        "%s %02d:%02d:%02d %s %s",
        local_ts.cast("date").cast("string"),
        (F.hour(local_ts) + 11) % 12 + 1,
        F.minute(local_ts),
        F.second(local_ts),
        F.when(F.hour(local_ts) < 12, "AM").otherwise("PM"),
        F.when(offset == STANDARD_OFFSET_SECONDS, "EST").otherwise("EDT"),
    )
    return F.when(instant.isNull(), "N/A").otherwise(formatted)


def _minute_index(local_ts: Column) -> Column:
    return F.floor((local_ts - F.expr(_MIN_TIMESTAMP)).cast("long") / 60)


def _interpret_as_utc(local_ts: Column) -> Column:
    return F.timestamp_seconds((local_ts - F.expr(_EPOCH)).cast(_SECONDS_DECIMAL_TYPE))
