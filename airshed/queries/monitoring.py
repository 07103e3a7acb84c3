"""Monitoring queries for the live pipeline: failed API calls, ingestion lag, revisions and volumes."""

from pyspark.sql import DataFrame, SparkSession

from airshed import schemas
from airshed.analytics import ingestion, sketches
from airshed.queries import sql
from airshed.session import new_work_folder
from airshed.sources.tables import read_table, write_and_read_back


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed calls and empty responses per endpoint and hour to distinguish outages from polling gaps."""
    return ingestion.endpoint_health(read_table(spark, data_dir, "poll_responses"))


ENDPOINT_HEALTH_SQL = f"""
WITH calls AS (
    SELECT *, CASE WHEN status < 400 THEN {sql.json_object("body")} END AS document FROM poll_responses)
SELECT endpoint, date_trunc('hour', {sql.parse_second_timestamp("ingested_at")}) AS hour_start, count(*) AS calls,
    count(*) - count(status) AS timeouts, count(*) FILTER (status >= 400) AS http_errors,
    count(*) FILTER (status < 400 AND document IS NULL) AS bad_bodies,
    count(document) FILTER (json_type(document, '$.current') IS DISTINCT FROM 'OBJECT') AS empty_answers,
    count(*) FILTER (json_type(document, '$.current') = 'OBJECT') AS good_answers,
    count(DISTINCT city) FILTER (document IS NULL) AS cities_hit
FROM calls GROUP BY 1, 2"""


def ingestion_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag and the staleness of the latest reading for each city."""
    return ingestion.ingestion_freshness(
        read_table(spark, data_dir, "processed_readings")
    )


INGESTION_FRESHNESS_SQL = f"""
WITH {sql.PROCESSED},
arrivals AS (
    SELECT city, observed_at, date_diff('second', observed_at, min(ingested_at)) AS lag
    FROM processed GROUP BY city, observed_at),
cities AS (
    SELECT city, count(*) AS readings, count(*) FILTER (lag > 3600) AS late_readings, count(lag) AS n,
        list(lag ORDER BY lag NULLS LAST) AS lags, max(observed_at) AS newest
    FROM arrivals GROUP BY city)
SELECT city, readings, late_readings, lags[(n + 1) // 2] AS p50_lag_s, lags[(19 * n + 19) // 20] AS p95_lag_s,
    lags[n] AS max_lag_s, date_diff('second', newest, max(newest) OVER ()) AS stale_s
FROM cities"""


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose values changed between polls and report their value ranges."""
    return ingestion.reading_revisions(
        read_table(spark, data_dir, "processed_readings")
    )


READING_REVISIONS_SQL = f"""
WITH {sql.PROCESSED}
SELECT city, observed_at, count(DISTINCT row({", ".join(schemas.LIVE_MEASURES.names)})) AS versions,
    count(*) AS row_count, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    min(temperature_2m) AS min_temperature_2m, max(temperature_2m) AS max_temperature_2m,
    min(european_aqi) AS min_european_aqi, max(european_aqi) AS max_european_aqi
FROM processed GROUP BY city, observed_at HAVING versions > 1"""


def reconcile_live_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile live readings with the history for the same hour, reporting match counts and MAE per city."""
    processed, history = (
        read_table(spark, data_dir, name)
        for name in ("processed_readings", "hourly_history")
    )
    return ingestion.reconcile_live_history(processed, history)


RECONCILE_LIVE_HISTORY_SQL = f"""
WITH {sql.STAGED}, {sql.HISTORY}
SELECT r.city, count(*) AS live_hours, count(h.city) AS matched_hours,
    avg(abs(r.temperature_2m - h.temperature_2m)) AS temperature_mae,
    count(r.pm2_5 - h.pm2_5) AS pm2_5_pairs, avg(abs(r.pm2_5 - h.pm2_5)) AS pm2_5_mae
FROM readings r LEFT JOIN history h ON h.city = r.city AND h.observed_at = r.observed_at
WHERE r.observed_at = date_trunc('hour', r.observed_at) GROUP BY r.city"""


def align_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each weather observation to the latest PM2.5 value within a three-hour lookback window."""
    return ingestion.align_air_readings(read_table(spark, data_dir, "landing_records"))


ALIGN_AIR_READINGS_SQL = f"""
WITH seen AS (
    SELECT DISTINCT city, {sql.parse_minute_timestamp("weather.time")} AS observed_at FROM landing_records
    WHERE city IS NOT NULL AND observed_at IS NOT NULL),
air AS (
    SELECT city, {sql.parse_minute_timestamp("air_quality.time")} AS air_observed_at,
        first(air_quality.pm2_5 ORDER BY {sql.parse_second_timestamp("ingested_at")} DESC NULLS LAST, air_quality.pm2_5 DESC) AS pm2_5
    FROM landing_records WHERE NOT isnan(air_quality.pm2_5) GROUP BY 1, 2)
SELECT s.city, observed_at, air_observed_at, pm2_5,
    date_diff('minute', air_observed_at, observed_at)::INT AS age_minutes
FROM seen s LEFT JOIN air a
    ON a.city = s.city AND air_observed_at BETWEEN observed_at - INTERVAL 180 MINUTE AND observed_at
QUALIFY row_number() OVER (PARTITION BY s.city, observed_at ORDER BY air_observed_at DESC) = 1"""


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct city and observation counts per country and day, with totals, from stored sketches."""
    daily_sketches = sketches.build_daily_sketches(
        read_table(spark, data_dir, "landing_records")
    )
    return sketches.estimate_distinct_readings(
        write_and_read_back(daily_sketches, new_work_folder(spark, "daily-sketches"))
    )


def approx_overpolled_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities with a disproportionate share of the landing records, a sign of duplicate pollers."""
    return sketches.find_overpolled_cities(
        read_table(spark, data_dir, "landing_records")
    )
