"""Strict timestamp parsing and UTC calendar fields.

All conversions use epoch seconds, so no result depends on ``spark.sql.session.timeZone``.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3600, 86400

_MINUTE_PREFIX_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"


def _parse_timestamp(text_col: str, pattern: str) -> Column:
    timestamp_ntz = F.col(text_col).try_cast("timestamp_ntz")
    return F.when(
        F.col(text_col).rlike(pattern),
        F.timestamp_seconds(F.unix_timestamp(timestamp_ntz)),
    )


def parse_minute_timestamp(text_col: str) -> Column:
    """Parse an observation timestamp formatted as ``2026-06-02T09:15``. Any other format yields null."""
    return _parse_timestamp(text_col, _MINUTE_PREFIX_PATTERN + r"\z")


def parse_second_timestamp(text_col: str) -> Column:
    """Parse an ingestion timestamp formatted as ``2026-06-02T09:21:07Z``. Any other format yields null."""
    return _parse_timestamp(text_col, _MINUTE_PREFIX_PATTERN + r":\d\dZ\z")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``bucket_seconds`` that contains ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_seconds(F.unix_seconds(timestamp) + seconds)


def hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(utc_day(timestamp), "month")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. ``2026-06-01 09:15:00+00``."""
    since_epoch = F.expr("INTERVAL '1' SECOND") * F.unix_seconds(timestamp)
    timestamp_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.concat(timestamp_ntz.cast("string"), F.lit("+00"))


def calendar_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return the UTC calendar fields of a timestamp, e.g. ``2025-06-01``, 6, ``Jun``, 0 and ``Sunday``."""
    day = utc_day(timestamp)
    return {
        "date": day.cast("string"),
        "month": F.month(day),
        "month_name": F.monthname(day),
        "hour": hour_of_day(timestamp),
        "weekday": F.date_format(day, "EEEE"),
    }


def utc_day_start(day: date) -> Column:
    """Return a timestamp literal for 00:00 UTC on ``day``."""
    return F.lit(datetime.combine(day, time.min, timezone.utc))


def within_days(
    timestamp_col: str, first_day: date | None, last_day: date | None
) -> Column:
    """Return whether a timestamp is in an inclusive UTC date range. ``None`` leaves that end unbounded.

    The column is compared directly so that the predicate is pushed down to the Parquet scan.
    """
    in_range = F.lit(True)
    if first_day:
        in_range &= F.col(timestamp_col) >= utc_day_start(first_day)
    if last_day:
        in_range &= F.col(timestamp_col) < utc_day_start(last_day + timedelta(days=1))
    return in_range
