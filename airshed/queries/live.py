"""Queries for the live pipeline, by stage and end to end: land, clean, load and model."""

from pyspark.sql import DataFrame, SparkSession

from airshed import schemas
from airshed.operators import cleaning, models, polls
from airshed.plans import warehouse as steps
from airshed.plans.landing import land_polls
from airshed.plans.live_run import LiveRun
from airshed.queries import sql
from airshed.queries.inputs import (
    export_city_config,
    export_city_directory,
    prepare_landing_folder,
    read_model_inputs,
)
from airshed.session import new_work_folder
from airshed.sources import city_files, landing
from airshed.sources.tables import read_table, table_path
from airshed.sources.warehouse import Warehouse
from airshed.streaming.cleaning import LandingCleaner


def read_city_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cities to poll from the exported JSON config, as the jobs do."""
    return city_files.read_city_config(spark, export_city_config(spark, data_dir)).drop(
        "entry_no"
    )


READ_CITY_CONFIG_SQL = "SELECT * EXCLUDE (entry_no) FROM city_config"


def poll_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the captured poll responses to the landing folder as nested JSON Lines and read them back."""
    work_dir = new_work_folder(spark, "polls")
    config = read_city_config(spark, data_dir)
    land_polls(
        read_table(spark, data_dir, "poll_responses"),
        config,
        f"{work_dir}/landing",
        f"{work_dir}/skipped",
    )
    return landing.read_landing(spark, f"{work_dir}/landing")


_POLLED = f"""{sql.last_calls_cte("poll_responses")},
polled AS (
    SELECT c.city, c.country, c.latitude, c.longitude,
        {sql.json_struct("w.document", "$.current", schemas.WEATHER_BLOCK)} AS weather,
        {sql.json_struct("a.document", "$.current", schemas.AIR_BLOCK)} AS air_quality, w.ingested_at
    FROM calls w JOIN calls a USING (city, ingested_at) JOIN city_config c USING (city)
    WHERE w.endpoint = 'weather' AND a.endpoint = 'air_quality'
        AND w.document IS NOT NULL AND a.document IS NOT NULL)"""

POLL_TO_LANDING_SQL = f"WITH {_POLLED} FROM polled"


def skipped_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities in each poll that produced no landing record, with the skip reason."""
    responses, config = (
        read_table(spark, data_dir, name) for name in ("poll_responses", "city_config")
    )
    return polls.find_skipped_polls(polls.assemble_landing(responses, config))


SKIPPED_POLLS_SQL = f"""
WITH {sql.last_calls_cte("poll_responses")}
SELECT city, ingested_at,
    CASE WHEN (city IN (SELECT city FROM city_config)) IS NOT TRUE THEN 'unknown_city'
        WHEN count(document) FILTER (endpoint = 'weather') = 0 THEN 'weather_failed'
        WHEN count(document) FILTER (endpoint = 'air_quality') = 0 THEN 'air_quality_failed' END AS skip_reason
FROM calls GROUP BY city, ingested_at HAVING skip_reason IS NOT NULL"""


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing files with their nested schema, skipping lines that are not JSON objects."""
    return landing.read_landing(spark, prepare_landing_folder(spark, data_dir))


READ_LANDING_SQL = f"""
SELECT unnest({sql.json_struct("document", "$", schemas.LANDING_RECORD)})
FROM (SELECT {sql.json_object("line_text")} AS document FROM landing_lines) WHERE document IS NOT NULL"""


def flatten_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and cast all landing records without filtering, to inspect the input to cleaning."""
    return cleaning.flatten_readings(read_table(spark, data_dir, "landing_records"))


FLATTEN_READINGS_SQL = f"WITH {sql.READINGS} FROM flat"


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all landing records in one batch: flatten, cast, deduplicate and add the AQI band."""
    return cleaning.clean_readings(read_table(spark, data_dir, "landing_records"))


CLEAN_READINGS_SQL = (
    f"WITH {sql.READINGS} SELECT *, {sql.AQI_CATEGORY} AS aqi_category FROM readings"
)


def stream_clean_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into the processed store and return its latest row per reading."""
    work_dir = new_work_folder(spark, "cleaning")
    cleaner = LandingCleaner(spark, f"{work_dir}/cleaner", f"{work_dir}/processed")
    readings = cleaner.catch_up(
        landing.stream_landing(spark, prepare_landing_folder(spark, data_dir))
    )
    return readings.select(*readings.drop("aqi_category").columns, "aqi_category")


STREAM_CLEAN_LANDING_SQL = f"""
WITH records AS ({READ_LANDING_SQL}), {sql.readings_ctes("records")}
SELECT *, {sql.AQI_CATEGORY} AS aqi_category FROM readings"""


def load_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw warehouse table with the processed readings and return it."""
    warehouse = Warehouse.scratch(spark)
    steps.load_raw(warehouse, table_path(data_dir, "processed_readings"))
    return warehouse.table(steps.RAW)


LOAD_RAW_TABLE_SQL = f"WITH {sql.PROCESSED} FROM processed"


def load_city_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city directory CSV into the warehouse and return the city staging view."""
    return steps.load_cities(
        Warehouse.scratch(spark), export_city_directory(spark, data_dir)
    )


LOAD_CITY_DIRECTORY_SQL = """
SELECT nullif(city, '') AS city, nullif(country, '') AS country, nullif(country_name, '') AS country_name,
    latitude AS city_latitude, longitude AS city_longitude, population, nullif(timezone, '') AS timezone
FROM city_directory"""


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested version of each reading, using the warehouse column names."""
    return models.stage_weather(read_table(spark, data_dir, "processed_readings"))


STAGE_WEATHER_SQL = f"""
WITH {sql.STAGED}
SELECT * RENAME (temperature_2m AS temperature_c, relative_humidity_2m AS humidity_pct,
    wind_speed_10m AS wind_speed_kmh)
FROM readings"""


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views, the fact table and both marts; return the fact table."""
    return steps.materialize_models(
        Warehouse.scratch(spark), *read_model_inputs(spark, data_dir)
    )[steps.FACT]


BUILD_MODELS_SQL = f"""
WITH {sql.STAGED}, {sql.FACT}
SELECT {sql.READING_ID} AS reading_id, city, country, country_name, population, timezone, observed_at,
    temperature_2m AS temperature_c, relative_humidity_2m AS humidity_pct, wind_speed_10m AS wind_speed_kmh,
    weather_code, pm10, pm2_5, european_aqi, ozone, aqi_category, {sql.TEMPERATURE_BAND} AS temperature_band,
    ingested_at
FROM fact"""


def weather_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the city mart: reading count, temperature, humidity and wind speed per city."""
    return steps.publish_city_mart(
        Warehouse.scratch(spark),
        steps.compute_mart_totals(*read_model_inputs(spark, data_dir)),
    )


WEATHER_BY_CITY_SQL = f"""
WITH {sql.STAGED}, {sql.FACT}
SELECT city, country, count(*) AS reading_count, {sql.rounded_mean("temperature_2m", 2)} AS avg_temperature_c,
    round(min(temperature_2m)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS min_temperature_c,
    round(max(temperature_2m)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS max_temperature_c,
    {sql.rounded_mean("relative_humidity_2m", 1)} AS avg_humidity_pct,
    round(max(wind_speed_10m)::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS max_wind_speed_kmh,
    max(observed_at) AS latest_observed_at
FROM fact GROUP BY city, country"""


def air_quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the country mart, ranked by mean AQI from worst to best."""
    totals = steps.compute_mart_totals(*read_model_inputs(spark, data_dir))
    return steps.publish_country_mart(Warehouse.scratch(spark), totals)


AIR_QUALITY_BY_COUNTRY_SQL = f"""
WITH {sql.STAGED}, {sql.FACT}
SELECT *, row_number() OVER (
    ORDER BY avg_european_aqi DESC NULLS LAST, country NULLS LAST, country_name NULLS LAST) AS position
FROM ({sql.COUNTRY_MART})"""


def live_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full live pipeline on the captured poll responses. Return the country mart even if checks fail."""
    work_dir = new_work_folder(spark, "live")
    directory = read_table(spark, data_dir, "city_directory")
    pipeline = LiveRun(
        work_dir,
        Warehouse.scratch(spark),
        export_city_config(spark, data_dir),
        directory,
        retry_delay_s=1,
    )
    result = pipeline.run(read_table(spark, data_dir, "poll_responses"))
    return result.relations[steps.COUNTRY_MART].drop("position")


LIVE_RUN_END_TO_END_SQL = f"""
WITH {_POLLED}, {sql.readings_ctes("polled")},
fact AS (FROM readings LEFT JOIN city_directory USING (city, country))
{sql.COUNTRY_MART}"""
