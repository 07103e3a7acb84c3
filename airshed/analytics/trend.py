"""Linear regression of PM2.5 on wind speed. The input has one row per city-day with mean ``wind`` and ``pm25``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.keys import city_day_id
from airshed.functions.stats import correlation
from airshed.operators.lookup import join_lookup

MIN_PAIRS = 3
TREND_POINTS = 50

# Differences between daily means below this tolerance are treated as rounding error.
CONSTANT_TOLERANCE = 1e-9


def fit_line(pairs: DataFrame, *keys: str) -> DataFrame:
    """Compute the :func:`wind_pm25_fit` result along with the wind range, ``calmest`` to ``windiest``."""
    can_fit = (F.count("*") >= MIN_PAIRS) & (
        F.max("wind") - F.min("wind") >= CONSTANT_TOLERANCE
    )
    is_pm25_constant = F.max("pm25") - F.min("pm25") < CONSTANT_TOLERANCE
    slope = F.when(
        can_fit, F.when(is_pm25_constant, 0.0).otherwise(F.regr_slope("pm25", "wind"))
    )
    return pairs.groupBy(*keys).agg(
        F.count("*").alias("pairs"),
        F.when(can_fit & ~is_pm25_constant, correlation("wind", "pm25")).alias(
            "correlation"
        ),
        slope.alias("slope"),
        (F.avg("pm25") - slope * F.avg("wind")).alias("intercept"),
        F.min("wind").alias("calmest"),
        F.max("wind").alias("windiest"),
    )


def wind_pm25_fit(pairs: DataFrame, *keys: str) -> DataFrame:
    """Compute the correlation and least-squares fit, overall or per key; null for too few pairs or constant wind."""
    return fit_line(pairs, *keys).drop("calmest", "windiest")


def wind_pm25_trend(pairs: DataFrame, num_points: int = TREND_POINTS) -> DataFrame:
    """Return evenly spaced points on the overall trend line across the wind range, or no rows if there is no fit."""
    fit = fit_line(pairs).filter(F.col("slope").isNotNull())
    wind = F.col("calmest") + (F.col("windiest") - F.col("calmest")) * F.col(
        "point"
    ) / (num_points - 1)
    return fit.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    ).select(
        "point",
        wind.alias("wind"),
        (F.col("intercept") + F.col("slope") * wind).alias("pm25"),
    )


def scatter_sample(pairs: DataFrame, max_per_country: int = 50) -> DataFrame:
    """Return a deterministic sample stratified by country. ``weight`` is the number of pairs each row represents.

    The pairs with the lowest hashes are selected. Each task keeps at most ``max_per_country`` rows per
    country before the shuffle, so large countries do not cause partition skew.
    """
    hash_rank = F.row_number().over(
        Window.partitionBy("country").orderBy(city_day_id())
    )
    sampled = pairs.withColumn("draw", hash_rank).filter(
        F.col("draw") <= max_per_country
    )
    with_counts = join_lookup(
        sampled, pairs.groupBy("country").count(), ["country"], nulls_match=True
    )
    weight = F.col("count") / F.least("count", F.lit(max_per_country))
    return with_counts.select(
        "country", "city", "day", "wind", "pm25", weight.alias("weight")
    )
