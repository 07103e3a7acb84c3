"""Aggregations for the dashboard panels.

Panels are computed from *partial aggregates*: rows of counts and sums. :func:`to_partial_aggregates` creates
one per hourly row, and :func:`merge_partial_aggregates` rolls them up to a coarser grain. A panel returns the
same result from either, so it can run directly on the history or share a pre-aggregated table with other panels.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import exact
from airshed.functions.bands import (
    PM25_DAILY_LIMIT,
    exceeds_limit,
    aqi_category,
    is_unhealthy,
)
from airshed.functions.stats import percent
from airshed.functions.times import hour_of_day, utc_day
from airshed.operators.ranking import add_row_numbers
from airshed.schemas import METRICS

# City columns required by the map. Rows with a null in any of them are excluded from the ranking.
CITY_KEYS = ("city", "country_name", "latitude", "longitude", "population")
_DIMENSIONS = (*CITY_KEYS, "country", "day", "hour", "aqi_category")
_TO_EVEN = exact.RoundingMode.TO_EVEN


def to_partial_aggregates(
    history: DataFrame, metrics: Collection[str] = METRICS
) -> DataFrame:
    """Convert each hourly row to a partial aggregate. This is only a projection; Spark prunes unused columns."""
    measures = sorted({*metrics, "wind_speed_10m"})
    return history.select(
        *CITY_KEYS,
        "country",
        utc_day("observed_at").alias("day"),
        hour_of_day("observed_at").alias("hour"),
        aqi_category().alias("aqi_category"),
        F.lit(1).alias("readings"),
        is_unhealthy().cast("int").alias("unhealthy"),
        exceeds_limit("pm2_5", PM25_DAILY_LIMIT).cast("int").alias("who_hours"),
        *(F.expr(f"double({name}) AS {name}_sum") for name in measures),
        *(F.expr(f"int({name} IS NOT NULL) AS {name}_count") for name in measures),
        *(
            exact.to_exact_total(name).alias(f"{name}_exact")
            for name in sorted(metrics)
        ),
    )


def merge_partial_aggregates(partials: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum partial aggregates by ``keys``. The result can be merged again."""
    value_cols = (name for name in partials.columns if name not in _DIMENSIONS)
    sums = (
        (exact.add_up if name.endswith("_exact") else F.sum)(name).alias(name)
        for name in value_cols
    )
    return partials.groupBy(*keys).agg(*sums)


def _mean(measure: str) -> Column:
    return F.try_divide(f"{measure}_sum", f"{measure}_count")


def _compute_rounded_means(
    partials: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    totals = [F.col(f"{metric}_exact").alias(metric) for metric in metrics]
    unpivoted = partials.unpivot(list(id_cols), totals, "metric", "total")
    return unpivoted.select(
        "metric", *id_cols, exact.rounded_mean("total", 1, _TO_EVEN).alias("value")
    )


def per_city(partials: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Return the mean ``value`` per city and metric, to one decimal. ``readings`` includes null values."""
    city_partials = merge_partial_aggregates(
        partials.dropna(subset=list(CITY_KEYS)), *CITY_KEYS
    )
    return _compute_rounded_means(city_partials, [*CITY_KEYS, "readings"], metrics)


def city_ranking(partials: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Rank the :func:`per_city` results with a ``position`` per metric, most polluted city first."""
    ranked = add_row_numbers(
        per_city(partials, metrics),
        [F.desc_nulls_last("value"), *CITY_KEYS],
        within="metric",
    )
    return ranked.select("metric", "position", *CITY_KEYS, "value", "readings")


def get_worst_and_cleanest_cities(partials: DataFrame) -> DataFrame:
    """Return one row with the cities of highest and lowest mean AQI, ignoring cities without AQI data."""
    city_aqi = per_city(partials, ["european_aqi"]).filter(F.col("value").isNotNull())
    extremes = {
        "worst": F.min(F.struct(-F.col("value"), "city", "value")),
        "cleanest": F.min(F.struct("value", "city")),
    }
    return city_aqi.agg(
        *(
            agg_expr[field].alias(f"{prefix}_{suffix}")
            for prefix, agg_expr in extremes.items()
            for field, suffix in (("city", "city"), ("value", "aqi"))
        )
    )


def kpi_aggregates(cities: Column) -> list[Column]:
    """Build KPI expressions over partial aggregates. The ``unhealthy_pct`` denominator includes null-AQI hours."""
    return [
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
        cities.alias("cities"),
        F.try_divide(F.sum("european_aqi_sum"), F.sum("european_aqi_count")).alias(
            "avg_european_aqi"
        ),
        percent(F.sum("unhealthy"), F.sum("readings")).alias("unhealthy_pct"),
        F.coalesce(F.sum("who_hours"), F.lit(0)).alias("who_hours"),
    ]


def selection_summary(partials: DataFrame) -> DataFrame:
    """Return one row: counts, mean AQI, share of Poor or worse hours and hours above the daily PM2.5 guideline."""
    return merge_partial_aggregates(partials, "city").agg(
        *kpi_aggregates(cities=F.count("city"))
    )


def headline(partials: DataFrame) -> DataFrame:
    """Return the selection summary together with the worst and cleanest cities."""
    extremes = get_worst_and_cleanest_cities(partials).select(F.struct("*")).scalar()
    summary = selection_summary(partials)
    return summary.withColumn("ends", extremes).select(*summary.columns, "ends.*")


def daily_series(partials: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Return the mean of each metric per city and day. Missing days are not filled in."""
    means = [_mean(metric).alias(metric) for metric in metrics]
    series = merge_partial_aggregates(partials, "day", "city").unpivot(
        ["day", "city"], means, "metric", "value"
    )
    return series.select("metric", "day", "city", "value")


def hour_month_matrix(
    partials: DataFrame, metrics: Sequence[str], months: Sequence[str]
) -> DataFrame:
    """Pivot each metric's mean by UTC hour (rows) and month name (columns), across all cities and years."""
    means = _compute_rounded_means(
        merge_partial_aggregates(partials, "hour", F.month("day").alias("month")),
        ["hour", "month"],
        metrics,
    )
    month_name = F.monthname(F.make_date(F.lit(2000), "month", F.lit(1)))
    non_null_means = means.filter(F.col("value").isNotNull()).withColumn(
        "month", month_name
    )
    return (
        non_null_means.groupBy("metric", "hour")
        .pivot("month", list(months))
        .max("value")
    )


def category_mix(partials: DataFrame) -> DataFrame:
    """Return the number and percentage of hours in each AQI category per city."""
    category_hours = partials.groupBy("city", "aqi_category").agg(
        F.sum("readings").alias("hours")
    )
    share = exact.rounded_quotient("100 * hours", "all_hours", 1, _TO_EVEN)
    with_total = category_hours.withColumn(
        "all_hours", F.sum("hours").over(Window.partitionBy("city"))
    )
    return with_total.select(*category_hours.columns, share.alias("share"))


def population_exposure(partials: DataFrame) -> DataFrame:
    """Compute how often each city's PM2.5 exceeds the daily guideline and how many people are affected.

    ``exposure_index`` is the number of people exposed in an average hour, in thousands.
    """
    person_hours = (
        "CAST(population AS DECIMAL(19, 0)) * CAST(unhealthy_hours AS DECIMAL(15, 0))"
    )
    exposure = (
        partials.filter(F.col("population").isNotNull())
        .groupBy("city", "population")
        .agg(
            F.sum("readings").alias("total_hours"),
            F.sum("who_hours").alias("unhealthy_hours"),
        )
        .withColumns(
            {
                "exceedance_pct": exact.rounded_quotient(
                    "100 * unhealthy_hours", "total_hours", 1, _TO_EVEN
                ),
                "exposure_index": exact.rounded_quotient(
                    person_hours, "1000 * total_hours", 0, _TO_EVEN
                ),
            }
        )
    )
    for sort_col, position_col in (
        ("exposure_index", "exposure_position"),
        ("exceedance_pct", "exceedance_position"),
    ):
        exposure = add_row_numbers(
            exposure, [F.desc(sort_col), "city", "population"], position_col
        )
    return exposure


def daily_wind_pm25(partials: DataFrame, *extra_keys: str) -> DataFrame:
    """Return mean ``wind`` and ``pm25`` for city-days that have both. Each mean ignores nulls independently."""
    daily_partials = merge_partial_aggregates(partials, "day", "city", *extra_keys)
    means = (_mean("wind_speed_10m").alias("wind"), _mean("pm2_5").alias("pm25"))
    return daily_partials.select("day", "city", *extra_keys, *means).dropna(
        subset=["wind", "pm25"]
    )
