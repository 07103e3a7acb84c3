"""Live ingestion monitoring: failed API calls, lag, revisions and reconciliation with the history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.json_text import with_pushdown_barrier, is_json_object
from airshed.functions.times import (
    HOUR,
    MINUTE,
    hour_start,
    parse_minute_timestamp,
    parse_second_timestamp,
    seconds_between,
)
from airshed.operators.latest import get_latest_readings
from airshed.operators.polls import FIRST_ERROR_STATUS, parse_current_block
from airshed.operators.timeline import with_lookback_columns
from airshed.schemas import READING_KEY

# Listed in order of precedence: each call is assigned the first matching outcome.
FAILURE_OUTCOMES = ("timeouts", "http_errors", "bad_bodies")
CALL_OUTCOMES = (*FAILURE_OUTCOMES, "empty_answers", "good_answers")


def endpoint_health(responses: DataFrame) -> DataFrame:
    """Count calls by outcome and the cities affected by failures, per endpoint and hour."""
    outcome = (
        F.when(F.col("status").isNull(), "timeouts")
        .when(F.col("status") >= FIRST_ERROR_STATUS, "http_errors")
        .when(~is_json_object("body"), "bad_bodies")
        .when(parse_current_block("body", schemas.struct()).isNull(), "empty_answers")
        .otherwise("good_answers")
    )
    calls = responses.select(
        "endpoint",
        hour_start(parse_second_timestamp("ingested_at")).alias("hour_start"),
        "city",
        outcome.alias("went"),
    )
    return calls.groupBy("endpoint", "hour_start").agg(
        F.count("*").alias("calls"),
        *(F.count_if(F.col("went") == name).alias(name) for name in CALL_OUTCOMES),
        F.count_distinct(
            F.when(F.col("went").isin(*FAILURE_OUTCOMES), F.col("city"))
        ).alias("cities_hit"),
    )


def ingestion_freshness(processed: DataFrame, late_after_s: int = HOUR) -> DataFrame:
    """Compute each city's lag to first ingestion and its staleness relative to the latest reading overall.

    Percentiles are exact and come from a histogram with one-second buckets. Regardless of polling
    frequency, a task handles at most one row per second of a city's maximum lag.
    """
    first_seen = processed.groupBy(*READING_KEY).agg(
        F.min("ingested_at").alias("ingested_at")
    )
    histogram = first_seen.groupBy(
        "city", seconds_between("observed_at", "ingested_at").alias("lag")
    ).agg(
        F.count("*").alias("readings"),
        F.count("ingested_at").alias("timed"),
        F.max("observed_at").alias("newest"),
    )
    cumulative_window = Window.partitionBy("city").orderBy("lag")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("timed").over(cumulative_window),
            "all": F.sum("timed").over(total_window),
        }
    )

    def lag_percentile(pct: int) -> Column:
        return F.min(
            F.when(100 * F.col("up_to") >= pct * F.col("all"), F.col("lag"))
        ).alias(f"p{pct}_lag_s")

    city_stats = cumulative_counts.groupBy("city").agg(
        F.sum("readings").alias("readings"),
        F.sum(
            F.when(F.col("lag") > late_after_s, F.col("readings")).otherwise(0)
        ).alias("late_readings"),
        lag_percentile(50),
        lag_percentile(95),
        F.max("lag").alias("max_lag_s"),
        F.max("newest").alias("newest"),
    )
    max_observed_at = processed.agg(F.max("observed_at")).scalar()
    return city_stats.withColumn(
        "stale_s", seconds_between("newest", max_observed_at)
    ).drop("newest")


def reading_revisions(processed: DataFrame) -> DataFrame:
    """Find readings whose measures changed between polls, with their temperature and AQI ranges."""
    versions = processed.groupBy(*READING_KEY, *schemas.LIVE_MEASURES.names).agg(
        F.count("*").alias("rows"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
    )
    readings = versions.groupBy(*READING_KEY).agg(
        F.count("*").alias("versions"),
        F.sum("rows").alias("row_count"),
        F.min("first").alias("first_ingested_at"),
        F.max("last").alias("last_ingested_at"),
        *(
            agg_fn(measure).alias(f"{prefix}_{measure}")
            for measure in ("temperature_2m", "european_aqi")
            for prefix, agg_fn in (("min", F.min), ("max", F.max))
        ),
    )
    return readings.filter(F.col("versions") > 1)


def reconcile_live_history(processed: DataFrame, history: DataFrame) -> DataFrame:
    """Compare on-the-hour live readings with the history: match counts and mean absolute error per city."""
    hourly_readings = processed.filter(
        F.col("observed_at") == hour_start("observed_at")
    )
    # Live data spans days while the history spans years, so filter to the live time range before joining.
    min_observed_at, max_observed_at = (
        processed.agg(agg_fn("observed_at")).scalar() for agg_fn in (F.min, F.max)
    )
    archived = history.filter(
        F.col("observed_at").between(min_observed_at, max_observed_at)
    ).select(*READING_KEY, F.struct("temperature_2m", "pm2_5").alias("archived"))

    def absolute_error(measure: str) -> Column:
        return F.abs(F.col(measure) - F.col("archived")[measure])

    joined = get_latest_readings(hourly_readings).join(
        archived, list(READING_KEY), "left"
    )
    return joined.groupBy("city").agg(
        F.count("*").alias("live_hours"),
        F.count("archived").alias("matched_hours"),
        F.avg(absolute_error("temperature_2m")).alias("temperature_mae"),
        F.count(absolute_error("pm2_5")).alias("pm2_5_pairs"),
        F.avg(absolute_error("pm2_5")).alias("pm2_5_mae"),
    )


def align_air_readings(records: DataFrame, max_age_s: int = 3 * HOUR) -> DataFrame:
    """As-of join each weather observation to the city's latest PM2.5 value by air-quality event time.

    The join unions both event types and forward-fills the air-quality value, which avoids generating
    candidate pairs.
    """

    def extract_events(block: str, *value_cols: Column) -> DataFrame:
        observed_at = with_pushdown_barrier(
            parse_minute_timestamp(f"{block}.time")
        ).alias("observed_at")
        return records.select("city", observed_at, *value_cols).dropna(
            subset=list(READING_KEY)
        )

    versioned_pm25 = F.struct(
        parse_second_timestamp("ingested_at"), "air_quality.pm2_5"
    ).alias("value")
    air_events = (
        extract_events("air_quality", versioned_pm25)
        .filter(F.col("value.pm2_5").isNotNull() & ~F.isnan("value.pm2_5"))
        .groupBy(*READING_KEY)
        .agg(
            F.struct("observed_at", F.max("value")["pm2_5"].alias("pm2_5")).alias("air")
        )
    )
    weather_events = (
        extract_events("weather").distinct().withColumn("is_weather", F.lit(True))
    )

    def forward_fill_air(window):
        return {
            "air": F.max("air").over(
                window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
            )
        }

    timeline = with_lookback_columns(
        weather_events.unionByName(air_events, allowMissingColumns=True),
        max_age_s,
        forward_fill_air,
    )
    age_s = seconds_between("air.observed_at", "observed_at")
    return (
        timeline.filter("is_weather")
        .withColumn("air", F.when(age_s <= max_age_s, F.col("air")))
        .select(
            *READING_KEY,
            F.col("air.observed_at").alias("air_observed_at"),
            "air.pm2_5",
            (age_s / MINUTE).cast("int").alias("age_minutes"),
        )
    )
