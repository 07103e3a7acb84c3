"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.times import format_utc_timestamp


def _city_hash(time_key: Column) -> Column:
    return F.md5(F.concat("city", F.lit("|"), time_key))


def reading_id() -> Column:
    """Return the MD5 hex digest of ``city`` and ``observed_at``, formatted as ``Name|2026-06-01 09:15:00+00``."""
    return _city_hash(format_utc_timestamp("observed_at"))


def city_day_id() -> Column:
    """Return the MD5 hex digest of ``city`` and ``day``, formatted as ``Name|2026-06-01``."""
    return _city_hash(F.col("day").cast("string"))
