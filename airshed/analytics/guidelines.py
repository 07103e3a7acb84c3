"""Reports that compare the hourly history with air-quality health guidelines."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airshed.functions.bands import (
    MIN_HOURS_PER_8H_WINDOW,
    MIN_HOURS_PER_DAY,
    OZONE_8H_LIMIT,
    PM25_ANNUAL_LIMIT,
    PM25_DAILY_LIMIT,
    exceeds_limit,
    is_unhealthy,
    mean_exceeds_limit,
)
from airshed.functions.stats import percent
from airshed.functions.times import HOUR, utc_day
from airshed.operators.timeline import (
    instants_to_spans,
    find_spells,
    with_lookback_columns,
)


def compute_daily_pm25_means(history: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the mean PM2.5 ``level`` per city and UTC day, or null if too few hours were measured."""
    daily_mean = F.when(F.count("pm2_5") >= MIN_HOURS_PER_DAY, F.avg("pm2_5"))
    return history.groupBy("city", utc_day("observed_at").alias("day")).agg(
        daily_mean.alias("level"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )


def who_daily_exceedance(history: DataFrame) -> DataFrame:
    """Count the daily means and the hourly values above the daily PM2.5 guideline, per city and month."""
    daily_means = compute_daily_pm25_means(
        history, hours_over=F.count_if(exceeds_limit("pm2_5", PM25_DAILY_LIMIT))
    )
    return daily_means.groupBy(
        "city", F.trunc("day", "month").alias("month_start")
    ).agg(
        F.count("level").alias("valid_days"),
        F.count_if(mean_exceeds_limit("level", PM25_DAILY_LIMIT)).alias("days_over"),
        F.max("level").alias("worst_level"),
        F.sum("hours_over").alias("hours_over"),
    )


def compute_rolling_mean(
    history: DataFrame, measure: str, window_hours: int, min_hours: int
) -> DataFrame:
    """Compute a time-based rolling ``mean`` for each row, or null if ``hours_present`` is below ``min_hours``."""
    lookback_s = (window_hours - 1) * HOUR

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(-lookback_s, 0)
        return {
            "hours_present": F.count(measure).over(frame),
            "mean": F.avg(measure).over(frame),
        }

    means = with_lookback_columns(
        history.select("city", "observed_at", measure),
        lookback_s,
        build_rolling_columns,
    ).drop(measure)
    return means.withColumn(
        "mean", F.when(F.col("hours_present") >= min_hours, F.col("mean"))
    )


def rolling_24h_pm25(history: DataFrame) -> DataFrame:
    """Compute the rolling 24-hour PM2.5 mean for each row and flag guideline exceedances."""
    means = compute_rolling_mean(
        history, "pm2_5", 24, MIN_HOURS_PER_DAY
    ).withColumnRenamed("mean", "mean_24h")
    return means.withColumn("exceeds", mean_exceeds_limit("mean_24h", PM25_DAILY_LIMIT))


def ozone_daily_peak(history: DataFrame) -> DataFrame:
    """Compute each city's peak 8-hour ozone mean ending on each UTC day and flag guideline exceedances.

    The guideline applies to the 8-hour peak because a daily mean would hide ozone's afternoon maximum.
    """
    by_city_day = compute_rolling_mean(
        history, "ozone", 8, MIN_HOURS_PER_8H_WINDOW
    ).groupBy("city", utc_day("observed_at").alias("day"))
    peaks = by_city_day.agg(
        F.count("mean").alias("windows"), F.max("mean").alias("peak_8h")
    )
    return peaks.withColumn("exceeds", mean_exceeds_limit("peak_8h", OZONE_8H_LIMIT))


def who_annual_exposure(history: DataFrame) -> DataFrame:
    """Compute population-weighted PM2.5 and the population exposed above the annual guideline, per country."""
    population = F.col("population")
    city_means = (
        history.filter(F.col("pm2_5").isNotNull() & (population > 0))
        .groupBy("country", "city", "population")
        .agg(F.avg("pm2_5").alias("level"))
    )
    exposed_population = F.sum(
        F.when(mean_exceeds_limit("level", PM25_ANNUAL_LIMIT), population).otherwise(0)
    )
    return city_means.groupBy("country").agg(
        F.count("*").alias("places"),
        F.sum(population).alias("people"),
        (F.sum(population * F.col("level")) / F.sum(population)).alias(
            "weighted_pm2_5"
        ),
        exposed_population.alias("people_over"),
        percent(exposed_population, F.sum(population)).alias("people_over_pct"),
    )


def find_pollution_episodes(history: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours rated Poor or worse, each with its earliest peak."""
    tiebreaker = (-F.unix_seconds("observed_at")).alias("earliness")
    unhealthy_hours = history.filter(is_unhealthy()).select(
        "city",
        "observed_at",
        "pm2_5",
        F.lit(1).alias("hours"),
        F.isnotnull("pm2_5").cast("int").alias("measured"),
        F.struct("european_aqi", tiebreaker, "observed_at").alias("peak"),
    )
    episodes = find_spells(
        instants_to_spans(unhealthy_hours),
        ["city"],
        HOUR,
        hours=F.sum,
        pm2_5=F.sum,
        measured=F.sum,
        peak=F.max,
    )
    return episodes.filter(F.col("hours") >= min_hours).select(
        "city",
        "started_at",
        "ended_at",
        "hours",
        F.col("peak.european_aqi").alias("peak_aqi"),
        F.col("peak.observed_at").alias("peak_at"),
        F.try_divide("pm2_5", "measured").alias("avg_pm2_5"),
    )


def get_worst_days_per_city(history: DataFrame, days: int = 5) -> DataFrame:
    """Return each city's top ``days`` days by mean AQI, breaking ties by earliest date."""
    daily_means = history.groupBy("city", utc_day("observed_at").alias("day")).agg(
        F.avg("european_aqi").alias("avg_european_aqi"),
        F.avg("pm2_5").alias("avg_pm2_5"),
        F.avg("wind_speed_10m").alias("avg_wind"),
    )
    position = F.row_number().over(
        Window.partitionBy("city").orderBy(F.desc("avg_european_aqi"), "day")
    )
    return (
        daily_means.filter(F.col("avg_european_aqi").isNotNull())
        .select("city", position.alias("position"), *daily_means.columns[1:])
        .filter(F.col("position") <= days)
    )
