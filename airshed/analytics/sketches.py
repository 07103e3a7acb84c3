"""Approximate aggregations using fixed-size sketches, for cases where exact results would shuffle every row."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from airshed.analytics.breakdowns import aggregate_by_levels
from airshed.functions.json_text import with_pushdown_barrier
from airshed.functions.times import parse_minute_timestamp, utc_day
from airshed.schemas import METRICS
from airshed.session import materialize

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

# KLL sketches of this size have a rank error within 0.07% at 99% confidence.
KLL_SIZE = 4096

# Per-task sketches are first merged within salt buckets so that no single task receives them all.
NUM_SALT_BUCKETS = 256

# 2**14 registers use 8 KB and give distinct counts a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

DISTINCT_LEVELS = {
    "all": (),
    "country": ("country",),
    "country_day": ("country", "day"),
}


def _group_with_salt(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("lane", F.spark_partition_id() % NUM_SALT_BUCKETS).groupBy(
        *keys, "lane"
    )


def estimate_pollutant_percentiles(
    history: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Estimate the median and upper percentiles per country and metric, with the exact count and maximum."""

    def summarize_metric(metric: str) -> Column:
        value = F.col(metric).cast("double")
        sketch = F.kll_sketch_agg_double(value, KLL_SIZE)
        fields = (
            sketch.alias("sketch"),
            F.count(value).alias("count"),
            F.max(value).alias("max"),
        )
        return F.struct(*fields).alias(metric)

    merged = (
        _group_with_salt(history.select("country", *metrics), "country")
        .agg(*map(summarize_metric, metrics))
        .unpivot("country", list(metrics), "metric", "part")
        .filter(F.col("part.count") > 0)
        .groupBy("country", "metric")
        .agg(
            F.expr("kll_merge_agg_double(part.sketch)").alias("sketch"),
            F.sum("part.count").alias("value_count"),
            F.max("part.max").alias("max_value"),
        )
    )
    estimates = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
        for name, rank in PERCENTILES.items()
    )
    return merged.select("country", "metric", "value_count", *estimates, "max_value")


def build_daily_sketches(records: DataFrame) -> DataFrame:
    """Count landing records and build HLL sketches of their cities and observations, per country and day."""
    observed_at = with_pushdown_barrier(parse_minute_timestamp("weather.time")).alias(
        "observed_at"
    )
    valid_records = records.select("country", "city", observed_at).dropna(
        subset=["city", "observed_at"]
    )
    # Hash the values first because the sketch ignores empty strings, which count as city names here.
    return valid_records.groupBy("country", utc_day("observed_at").alias("day")).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(F.xxhash64("city"), HLL_LOG_REGISTERS).alias("cities"),
        F.hll_sketch_agg(F.xxhash64("city", "observed_at"), HLL_LOG_REGISTERS).alias(
            "observations"
        ),
    )


def estimate_distinct_readings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per country-day, per country and overall from :func:`build_daily_sketches` output."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("cities", "observations")
    )
    return aggregate_by_levels(
        sketches, DISTINCT_LEVELS, F.sum("records").alias("records"), *estimates
    )


def find_overpolled_cities(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all cities with at least ``min_share`` of the landing records, and none with less than half of that.

    Counts are summed from an approximate top-k per salt bucket. As a fraction of all records, the sketch
    error is below ``min_share / 8``, and buckets where the city is outside the top-k add at most another
    ``min_share / 8``.
    """
    max_items_tracked = math.ceil(30 / min_share)
    top_k = math.ceil(8 / min_share)
    per_bucket = materialize(
        _group_with_salt(records.select("city").dropna()).agg(
            F.expr(f"approx_top_k(city, {top_k}, {max_items_tracked})").alias(
                "leaders"
            ),
            F.count("*").alias("records"),
        )
    )
    return (
        per_bucket.select(F.inline("leaders").alias("city", "records"))
        .groupBy("city")
        .agg(F.sum("records").alias("records"))
        .withColumn("total_records", per_bucket.agg(F.sum("records")).scalar())
        .filter(F.col("records") >= 0.75 * min_share * F.col("total_records"))
    )
