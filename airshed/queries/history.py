"""Queries that build the hourly history and check its coverage."""

from pyspark.sql import DataFrame, SparkSession

from airshed import schemas
from airshed.analytics import anomalies, coverage
from airshed.functions.bands import is_unhealthy
from airshed.operators import archive, cities, history
from airshed.plans import backfill
from airshed.queries import sql
from airshed.queries.inputs import export_city_files
from airshed.session import new_work_folder
from airshed.sources.tables import read_table

_ENRICHED = f"""
SELECT city, country, country_name, latitude, longitude, population, timezone, observed_at,
    strftime(observed_at, '%Y-%m-%d') AS date, month(observed_at)::INT AS month,
    strftime(observed_at, '%b') AS month_name, hour(observed_at)::INT AS hour, dayname(observed_at) AS weekday,
    {", ".join(schemas.HOURLY_WEATHER.names)}, {sql.TEMPERATURE_BAND} AS temperature_band,
    pm2_5, pm10, european_aqi, {sql.AQI_CATEGORY} AS aqi_category,
    ozone, nitrogen_dioxide, sulphur_dioxide, carbon_monoxide,
    (pm2_5 > 15) IS TRUE AS pm25_exceeds_who_24h, (pm2_5 > 5) IS TRUE AS pm25_exceeds_who_annual"""


def explode_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and explode the archive responses into typed hourly rows with lineage columns."""
    return archive.explode_hourly(read_table(spark, data_dir, "archive_responses"))


EXPLODE_HOURLY_SQL = f"""
WITH calls AS (SELECT *, {sql.json_object("body")} AS document FROM archive_responses WHERE status < 400),
{sql.exploded_hours_cte("calls")}
SELECT * EXCLUDE (ingested_at) FROM hours"""


def join_weather_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly weather and air quality within each fetch, without deduplicating overlapping fetches."""
    return archive.join_weather_air(read_table(spark, data_dir, "archive_responses"))


JOIN_WEATHER_AIR_SQL = f"WITH {sql.FETCHED} FROM matched"


def city_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each configured city with its country name, population and time zone from the city directory."""
    config, directory = (
        read_table(spark, data_dir, name) for name in ("city_config", "city_directory")
    )
    return cities.build_city_reference(config, directory)


CITY_REFERENCE_SQL = f"WITH {sql.COMPLETED_CITIES} FROM completed"


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from the archive responses, write it as Parquet and CSV, and return the stored table."""
    responses = read_table(spark, data_dir, "archive_responses")
    output_dir = new_work_folder(spark, "backfill")
    return backfill.backfill_history(
        responses, *export_city_files(spark, data_dir), output_dir
    ).history


BACKFILL_HISTORY_SQL = f"""
WITH {sql.FETCHED}, {sql.COMPLETED_CITIES}
{_ENRICHED}
FROM fetched JOIN (FROM completed QUALIFY entry_no = min(entry_no) OVER (PARTITION BY city)) USING (city)"""


def backfill_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the backfill uses each archive fetch, with the reason for any it skips."""
    responses, config = (
        read_table(spark, data_dir, name)
        for name in ("archive_responses", "city_config")
    )
    return archive.fetch_report(responses, config)


BACKFILL_FETCH_REPORT_SQL = f"""
WITH {sql.last_calls_cte("archive_responses")},
sized AS (
    SELECT *, CASE WHEN document IS NOT NULL
        THEN coalesce(json_array_length(document, '$.hourly.time'), 0)::INT END AS hours
    FROM calls),
fetches AS (
    SELECT city, ingested_at, max(hours) FILTER (endpoint = 'weather') AS weather_hours,
        max(hours) FILTER (endpoint = 'air_quality') AS air_hours
    FROM sized GROUP BY ALL)
SELECT *, CASE WHEN NOT EXISTS (FROM city_config c WHERE c.city = f.city) THEN 'unknown_city'
    WHEN weather_hours + air_hours IS NULL THEN 'failed' WHEN weather_hours = 0 THEN 'no_weather'
    WHEN air_hours = 0 THEN 'weather_only' ELSE 'complete' END AS outcome
FROM fetches f"""


def enrich_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar columns, temperature and AQI bands, and health flags to the hourly history."""
    enriched = history.enrich_history(read_table(spark, data_dir, "hourly_history"))
    return enriched.withColumn("is_unhealthy", is_unhealthy())


ENRICH_HISTORY_SQL = f"""
WITH {sql.HISTORY}
{_ENRICHED}, aqi_category IN ('Poor', 'Very poor', 'Extremely poor') AS is_unhealthy FROM history"""


def union_live_and_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the live readings and the history by column name, allowing missing columns."""
    return history.union_readings(
        history=read_table(spark, data_dir, "hourly_history"),
        live=read_table(spark, data_dir, "processed_readings"),
    )


UNION_LIVE_AND_HISTORY_SQL = f"""
WITH {sql.HISTORY}, {sql.PROCESSED}
SELECT 'history' AS source, * FROM history UNION ALL BY NAME SELECT 'live' AS source, * FROM processed"""


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the history: row and city counts, time range, nulls in key columns, AQI coverage and value ranges."""
    return coverage.profile_history(read_table(spark, data_dir, "hourly_history"))


HISTORY_PROFILE_SQL = f"""
WITH {sql.HISTORY}
SELECT count(*) AS row_count, count(DISTINCT city) AS city_count,
    min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
    3 * count(*) - count(city) - count(observed_at) - count(temperature_2m) AS key_nulls,
    100 * count(european_aqi) / nullif(count(*), 0) AS aqi_present_pct,
    min(european_aqi) AS min_european_aqi, max(european_aqi) AS max_european_aqi,
    min(pm2_5) AS min_pm2_5, max(pm2_5) AS max_pm2_5,
    min(temperature_2m) AS min_temperature_2m, max(temperature_2m) AS max_temperature_2m
FROM history"""


def rows_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows per city to identify incomplete or failed backfills."""
    return coverage.rows_per_city(read_table(spark, data_dir, "hourly_history"))


ROWS_PER_CITY_SQL = (
    "SELECT city, count(*) AS row_count FROM hourly_history GROUP BY city"
)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing hours per city for the next backfill to fetch."""
    return coverage.find_history_gaps(read_table(spark, data_dir, "hourly_history"))


HISTORY_GAPS_SQL = f"""
WITH {sql.HISTORY}
SELECT city, observed_at + INTERVAL 1 HOUR AS gap_start, resumed_at - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', observed_at, resumed_at) - 1 AS missing_hours
FROM (SELECT *, lead(observed_at) OVER (PARTITION BY city ORDER BY observed_at) AS resumed_at FROM history)
WHERE missing_hours > 0"""


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linearly interpolated PM2.5 values for gaps of up to three hours."""
    return coverage.fill_short_gaps(read_table(spark, data_dir, "hourly_history"))


FILL_SHORT_GAPS_SQL = f"""
WITH {sql.HISTORY},
holes AS (
    SELECT city, observed_at, pm2_5, lead(pm2_5) OVER w AS next_value,
        date_diff('hour', observed_at, lead(observed_at) OVER w) AS steps
    FROM history WHERE pm2_5 IS NOT NULL WINDOW w AS (PARTITION BY city ORDER BY observed_at)),
filled AS (
    SELECT city, observed_at + to_hours(step) AS observed_at, pm2_5 + (next_value - pm2_5) * step / steps AS pm2_5
    FROM (SELECT *, unnest(range(1, steps)) AS step FROM holes WHERE steps <= 4))
SELECT f.*, h.city IS NOT NULL AS row_existed
FROM filled f LEFT JOIN history h ON h.city = f.city AND h.observed_at = f.observed_at"""


def stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect measures that stay constant for six or more consecutive hours, a sign of a stalled source."""
    return anomalies.stuck_values(read_table(spark, data_dir, "hourly_history"))


STUCK_VALUES_SQL = f"""
WITH {sql.HISTORY},
cells AS (FROM history UNPIVOT (value FOR measure IN (temperature_2m, pm2_5, pm10, nitrogen_dioxide))),
runs AS (
    SELECT *, observed_at - to_hours(row_number() OVER (PARTITION BY city, measure, value ORDER BY observed_at)) AS run
    FROM cells)
SELECT city, measure, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS hours, value
FROM runs GROUP BY city, measure, value, run HAVING hours >= 6"""


def pm25_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly PM2.5 outliers by modified z-score within each city and month."""
    return anomalies.pm25_outliers(read_table(spark, data_dir, "hourly_history"))


PM25_OUTLIERS_SQL = f"""
WITH {sql.HISTORY},
hours AS (SELECT city, observed_at, pm2_5, date_trunc('month', observed_at) AS month FROM history),
usual AS (SELECT city, month, median(pm2_5) AS median, mad(pm2_5) AS mad FROM hours GROUP BY ALL)
SELECT city, observed_at, pm2_5, median, mad, 0.6745::DOUBLE * (pm2_5 - median) / mad AS score
FROM hours JOIN usual USING (city, month) WHERE mad > 0 AND abs(score) > 3.5"""
