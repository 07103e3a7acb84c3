"""Streaming queries. Each runs a job from a fresh checkpoint until it has processed its whole source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.operators.polls import ENDPOINTS
from airshed.queries import sql
from airshed.session import new_work_folder
from airshed.sources.tables import read_table, stream_table
from airshed.streaming import readings
from airshed.streaming.closing import ClosedHours
from airshed.streaming.counters import QualityCounters
from airshed.streaming.job import StreamJob
from airshed.streaming.pairing import EndpointPairs
from airshed.streaming.spells import PollOutages, UnhealthyAlerts


def _run_landing_job(
    spark: SparkSession, data_dir: str, job: type[StreamJob], *inputs: DataFrame
) -> DataFrame:
    stream_df = stream_table(spark, data_dir, "landing_records")
    return job(spark, new_work_folder(spark, job.__name__), *inputs).catch_up(stream_df)


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current readings table, upserting late and re-polled records with no lateness limit."""
    return _run_landing_job(spark, data_dir, readings.LateCorrections)


STREAM_LATE_CORRECTIONS_SQL = f"""
WITH {sql.READINGS}
FROM readings JOIN (
    SELECT city, observed_at, min(ingested_at) AS first_ingested_at, count(*) AS records FROM valid GROUP BY ALL
) USING (city, observed_at)"""


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather and air quality reading for each city."""
    return _run_landing_job(spark, data_dir, readings.CurrentConditions)


STREAM_CURRENT_CONDITIONS_SQL = f"""
WITH {sql.READINGS}
SELECT *, {sql.AQI_CATEGORY} AS aqi_category
FROM readings QUALIFY observed_at = max(observed_at) OVER (PARTITION BY city)"""


def stream_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream by city and hour, deduplicating re-polled observations."""
    return _run_landing_job(spark, data_dir, readings.HourlyReadings)


_HOURLY = """
SELECT city, date_trunc('hour', observed_at) AS hour_start, count(*) AS readings,
    avg(temperature_2m) AS avg_temperature_2m, avg(pm2_5) AS avg_pm2_5,
    max(wind_speed_10m) AS max_wind_speed_10m, max(european_aqi) AS max_european_aqi"""

STREAM_HOURLY_READINGS_SQL = (
    f"WITH {sql.READINGS} {_HOURLY} FROM readings GROUP BY 1, 2"
)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize each city's hourly windows an hour after they end. Later records are diverted, not aggregated."""
    return _run_landing_job(spark, data_dir, ClosedHours)


# Matches the streaming result when a single run processes the whole backlog, in any number of micro-batches.
STREAM_CLOSED_HOURS_SQL = f"""
WITH {sql.READINGS},
timely AS (
    SELECT *, date_trunc('hour', observed_at) + INTERVAL 2 HOUR AS deadline FROM valid
    WHERE (ingested_at > deadline OR observed_at > ingested_at + INTERVAL 24 HOUR) IS NOT TRUE),
kept AS ({sql.select_latest("timely")}),
vouched AS (SELECT DISTINCT city, least(observed_at, ingested_at) AS moment FROM kept WHERE ingested_at IS NOT NULL),
backed AS (FROM vouched QUALIFY moment <= lag(moment) OVER (PARTITION BY city ORDER BY moment) + INTERVAL 24 HOUR),
clocks AS (SELECT city, max(moment) AS clock FROM backed GROUP BY city),
shared AS (SELECT date_trunc('hour', quantile_disc(clock, 0.5)) AS clock FROM clocks HAVING count(*) >= 3)
{_HOURLY} FROM kept LEFT JOIN clocks USING (city)
WHERE deadline < clock OR deadline < (SELECT shared.clock - INTERVAL 24 HOUR FROM shared) GROUP BY 1, 2"""


def stream_sliding_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's 24-hour PM2.5 mean, sliding hourly, and flag daily guideline exceedances."""
    return _run_landing_job(spark, data_dir, readings.SlidingPm25)


STREAM_SLIDING_PM25_SQL = f"""
WITH {sql.READINGS}
SELECT city, date_trunc('hour', observed_at) + to_hours(ahead) AS window_end, count(*) AS readings,
    avg(pm2_5) AS avg_pm2_5, avg(pm2_5) > 15 + 1e-9 AS exceeds
FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM readings WHERE pm2_5 IS NOT NULL) GROUP BY 1, 2"""


def stream_country_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the country mart incrementally from the stream, without a full rebuild."""
    return _run_landing_job(
        spark,
        data_dir,
        readings.CountryMart,
        read_table(spark, data_dir, "city_directory"),
    )


STREAM_COUNTRY_MART_SQL = f"WITH {sql.READINGS}, {sql.FACT} {sql.COUNTRY_MART}"


def stream_unhealthy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per episode of Poor or worse AQI in a city, extended and merged as records arrive."""
    return _run_landing_job(spark, data_dir, UnhealthyAlerts)


STREAM_UNHEALTHY_ALERTS_SQL = f"""
WITH hits AS (
    SELECT city, {sql.parse_minute_timestamp("weather.time")} AS hit_at, max(air_quality.european_aqi) AS aqi
    FROM landing_records WHERE city IS NOT NULL AND hit_at IS NOT NULL GROUP BY 1, 2 HAVING aqi > 60),
breaks AS (
    SELECT *, hit_at > lag(hit_at) OVER (PARTITION BY city ORDER BY hit_at) + INTERVAL 1 HOUR AS opens FROM hits),
alerts AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY hit_at) AS alert FROM breaks)
SELECT city, min(hit_at) AS started_at, max(hit_at) AS ended_at, count(*) AS observations, max(aqi) AS peak_aqi
FROM alerts GROUP BY city, alert"""


def stream_poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages where a city was not polled for more than three poll intervals."""
    return _run_landing_job(spark, data_dir, PollOutages)


STREAM_POLL_OUTAGES_SQL = f"""
WITH polls AS (
    SELECT DISTINCT city, {sql.parse_second_timestamp("ingested_at")} AS last_seen_at FROM landing_records
    WHERE city IS NOT NULL AND last_seen_at IS NOT NULL)
SELECT *, lead(last_seen_at) OVER (PARTITION BY city ORDER BY last_seen_at) AS resumed_at,
    date_diff('second', last_seen_at, resumed_at) AS silent_s
FROM polls QUALIFY silent_s > 900"""


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bad landing records per ingestion hour, to detect a broken source before it shows in the marts."""
    return _run_landing_job(
        spark, data_dir, QualityCounters, read_table(spark, data_dir, "city_directory")
    )


STREAM_QUALITY_COUNTERS_SQL = f"""
WITH timed AS (
    SELECT *, {sql.parse_minute_timestamp("weather.time")} AS observed, {sql.parse_second_timestamp("ingested_at")} AS ingested,
        EXISTS (FROM city_directory d WHERE d.city = r.city) AS known
    FROM landing_records r)
SELECT date_trunc('hour', ingested) AS hour_start, count(*) AS records, count(*) - count(city) AS null_city,
    count(city) FILTER (NOT known) AS unknown_city, count(*) - count(observed) AS bad_time,
    count(*) - count({sql.nan_to_null("weather.temperature_2m")}) AS no_temperature,
    count(*) - count(air_quality.european_aqi) AS no_aqi,
    count(*) FILTER (ingested > observed + INTERVAL 1 HOUR) AS late
FROM timed GROUP BY 1"""


def stream_pair_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the weather and air quality streams by poll, keeping incomplete polls."""
    responses_df = stream_table(spark, data_dir, "poll_responses")
    weather_df, air_df = (
        responses_df.filter(F.col("endpoint") == endpoint) for endpoint in ENDPOINTS
    )
    return EndpointPairs(spark, new_work_folder(spark, "EndpointPairs")).catch_up(
        weather_df.union(air_df)
    )


STREAM_PAIR_ENDPOINTS_SQL = f"""
WITH {sql.last_calls_cte("poll_responses")},
w AS (
    SELECT *, {sql.json_struct("document", "$.current", schemas.WEATHER_BLOCK)} AS block
    FROM calls WHERE endpoint = 'weather'),
a AS (
    SELECT *, {sql.json_struct("document", "$.current", schemas.AIR_BLOCK)} AS block
    FROM calls WHERE endpoint = 'air_quality')
SELECT city, ingested_at, w.response_id AS weather_response_id, a.response_id AS air_response_id,
    w.document IS NOT NULL AND a.document IS NOT NULL AS complete,
    if(complete, w.block.temperature_2m, NULL) AS temperature_2m, if(complete, a.block.pm2_5, NULL) AS pm2_5
FROM w FULL JOIN a USING (city, ingested_at) WHERE city IS NOT NULL"""
