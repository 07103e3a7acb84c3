"""Time-based rollups of live readings. The input has one row per city and observation time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.bands import PM25_DAILY_LIMIT, mean_exceeds_limit
from airshed.functions.times import hour_start, utc_day

WINDOW_HOURS = 24


def hourly_readings(readings: DataFrame) -> DataFrame:
    """Aggregate by city and clock hour: reading count, mean temperature and PM2.5, and maximum wind speed and AQI."""
    return readings.groupBy("city", hour_start("observed_at").alias("hour_start")).agg(
        F.count("*").alias("readings"),
        *(F.avg(name).alias(f"avg_{name}") for name in ("temperature_2m", "pm2_5")),
        *(
            F.max(name).alias(f"max_{name}")
            for name in ("wind_speed_10m", "european_aqi")
        ),
    )


def daily_readings(readings: DataFrame) -> DataFrame:
    """Aggregate by city and UTC day: reading count, temperature statistics, mean PM2.5 and latest observation time."""
    return readings.groupBy("city", utc_day("observed_at").alias("day")).agg(
        F.count("*").alias("reading_count"),
        F.avg("temperature_2m").alias("avg_temperature_c"),
        F.min("temperature_2m").alias("min_temperature_c"),
        F.max("temperature_2m").alias("max_temperature_c"),
        F.avg("pm2_5").alias("avg_pm2_5"),
        F.max("observed_at").alias("latest_observed_at"),
    )


def hourly_pm25(readings: DataFrame) -> DataFrame:
    """Count (``readings``, possibly 0) and sum (``total``) the non-null PM2.5 values per city and clock hour."""
    return readings.groupBy("city", hour_start("observed_at").alias("hour_start")).agg(
        F.count("pm2_5").alias("readings"), F.sum("pm2_5").alias("total")
    )


def sliding_pm25(hourly_totals: DataFrame) -> DataFrame:
    """Compute 24-hour sliding-window means from :func:`hourly_pm25` and flag those above the daily guideline.

    The input is first repartitioned by city and day. Each hour is then expanded into its 24 windows and partially
    aggregated within one task, so the second shuffle carries two rows per hour instead of 24.
    """
    by_day = hourly_totals.repartition("city", utc_day("hour_start"))
    windows = by_day.groupBy(
        "city", F.window("hour_start", f"{WINDOW_HOURS} hours", "1 hour")
    ).agg(
        F.sum("readings").alias("readings"),
        F.try_divide(F.sum("total"), F.sum("readings")).alias("avg_pm2_5"),
    )
    exceeds_limit = mean_exceeds_limit("avg_pm2_5", PM25_DAILY_LIMIT).alias("exceeds")
    return windows.select(
        "city",
        F.col("window.end").alias("window_end"),
        "readings",
        "avg_pm2_5",
        exceeds_limit,
    )
