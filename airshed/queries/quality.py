"""Data quality checks, quarantine queries and audits."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.bands import AQI_LABELS, aqi_category
from airshed.functions.keys import reading_id
from airshed.operators import cities
from airshed.operators.checks import (
    AcceptedValues,
    AgreesWith,
    Check,
    InRange,
    NotNull,
    Relationships,
    Unique,
    find_failing_rows,
)
from airshed.plans.landing import quarantine_lines
from airshed.plans.publishing import PUBLISHED, publish_validated
from airshed.plans.warehouse import ChecksFailedError, check_models, build_models
from airshed.queries import sql
from airshed.queries.inputs import read_model_inputs
from airshed.session import new_work_folder
from airshed.sources.tables import read_table
from airshed.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

READINGS = "processed_readings"
DIRECTORY = "city_directory"

# Plausible (min, max) range of each live measure, wide enough for any location on earth.
PLAUSIBLE = {
    "temperature_2m": (-90, 60),
    "relative_humidity_2m": (0, 100),
    "wind_speed_10m": (0, 410),
    "weather_code": (0, 99),
    "pm10": (0, 10_000),
    "pm2_5": (0, 10_000),
    "european_aqi": (0, 10_000),
    "ozone": (0, 2000),
}


def _find_failing_rows(spark: SparkSession, data_dir: str, *checks: Check) -> DataFrame:
    readings_df, directory_df = read_model_inputs(spark, data_dir)
    derived_columns = {"reading_id": reading_id(), "expected_category": aqi_category()}
    relations = {
        READINGS: readings_df.withColumns(derived_columns),
        DIRECTORY: directory_df,
    }
    return find_failing_rows(relations, checks)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directory rows and stored readings with a null city, country or observation time."""
    checks = [
        NotNull(table, column)
        for table in (DIRECTORY, READINGS)
        for column in ("city", "country")
    ]
    failing_df = _find_failing_rows(
        spark, data_dir, *checks, NotNull(READINGS, "observed_at")
    )
    return failing_df.select(
        "relation", "column_name", "city", "country", "observed_at"
    )


CHECK_NOT_NULL_SQL = f"""
WITH {sql.PROCESSED}, cells AS (
    SELECT 'city_directory' AS relation, unnest(['city', 'country']) AS column_name, city, country,
        NULL::TIMESTAMP AS observed_at, unnest([city, country]) AS cell
    FROM city_directory
    UNION ALL
    SELECT 'processed_readings', unnest(['city', 'country', 'observed_at']), city, country, observed_at,
        unnest([city, country, observed_at::VARCHAR])
    FROM processed)
SELECT * EXCLUDE (cell) FROM cells WHERE cell IS NULL"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate city names in the directory and duplicate reading IDs in the stored readings."""
    failing_df = _find_failing_rows(
        spark, data_dir, Unique(DIRECTORY, "city"), Unique(READINGS, "reading_id")
    )
    return failing_df.select("relation", "value", "occurrences")


CHECK_UNIQUE_SQL = f"""
WITH {sql.PROCESSED}, cells AS (
    SELECT 'city_directory' AS relation, city AS value FROM city_directory
    UNION ALL SELECT 'processed_readings', {sql.READING_ID} FROM processed)
SELECT relation, value, count(value) AS occurrences FROM cells GROUP BY ALL HAVING occurrences > 1"""


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored readings whose AQI label is not one of the seven accepted values."""
    failing_df = _find_failing_rows(
        spark, data_dir, AcceptedValues(READINGS, "aqi_category", accepted=AQI_LABELS)
    )
    return failing_df.select("city", "observed_at", "ingested_at", "aqi_category")


CHECK_ACCEPTED_VALUES_SQL = f"""
WITH {sql.PROCESSED}
SELECT city, observed_at, ingested_at, aqi_category FROM processed WHERE aqi_category NOT IN {sql.LABELS}"""


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored readings whose city is missing from the directory."""
    failing_df = _find_failing_rows(
        spark, data_dir, Relationships(READINGS, "city", parent=DIRECTORY)
    )
    return failing_df.select("city", "country", "observed_at", "ingested_at")


CHECK_RELATIONSHIPS_SQL = f"""
WITH {sql.PROCESSED}
SELECT city, country, observed_at, ingested_at FROM processed ANTI JOIN city_directory USING (city)"""


def check_aqi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored readings whose label does not match their AQI value, along with the expected label."""
    failing_df = _find_failing_rows(
        spark, data_dir, AgreesWith(READINGS, "aqi_category", other="expected_category")
    )
    return failing_df.select(
        "city",
        "observed_at",
        "ingested_at",
        "european_aqi",
        "aqi_category",
        "expected_category",
    )


CHECK_AQI_LABELS_SQL = f"""
WITH {sql.PROCESSED}
SELECT city, observed_at, ingested_at, european_aqi, aqi_category, {sql.AQI_CATEGORY} AS expected_category
FROM processed WHERE aqi_category != expected_category"""


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range stored measures, such as a -99 sentinel, that would distort the mart averages."""
    checks = [
        InRange(READINGS, measure, *bounds) for measure, bounds in PLAUSIBLE.items()
    ]
    value = F.coalesce(
        *(
            F.when(F.col("column_name") == measure, F.col(measure))
            for measure in PLAUSIBLE
        )
    )
    failing_df = _find_failing_rows(spark, data_dir, *checks)
    return failing_df.select(
        "city", "observed_at", "ingested_at", "column_name", value.alias("value")
    )


CHECK_VALUE_RANGES_SQL = f"WITH {sql.PROCESSED}" + " UNION ALL ".join(
    f"""
    SELECT city, observed_at, ingested_at, '{measure}' AS column_name, {measure}::DOUBLE AS value
    FROM processed WHERE value < {min_value} OR value > {max_value}"""
    for measure, (min_value, max_value) in PLAUSIBLE.items()
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the seventeen model checks. Failures are logged and reported in ``passed``."""
    try:
        return check_models(build_models(*read_model_inputs(spark, data_dir)))
    except ChecksFailedError as error:
        log.error("%s", error)
        return error.report


_FAILURES = {
    "not_null": "SELECT count(*) FROM {0} WHERE {1} IS NULL",
    "unique": "SELECT count(*) FROM (SELECT 1 FROM {0} GROUP BY {1} HAVING count({1}) > 1)",
    "relationships": "SELECT count({1}) FROM {0} ANTI JOIN stg_cities USING ({1})",
    "accepted_values": "SELECT count(*) FROM {0} WHERE {1} NOT IN " + sql.LABELS,
}
_CHECKED = {
    ("cities", "city"): "not_null unique",
    ("cities", "country"): "not_null",
    ("stg_cities", "city"): "not_null unique",
    ("stg_weather", "city"): "not_null relationships",
    ("stg_weather", "observed_at"): "not_null",
    ("stg_weather", "aqi_category"): "accepted_values",
    ("fct_weather_readings", "reading_id"): "not_null unique",
    ("fct_weather_readings", "city"): "not_null",
    ("fct_weather_readings", "observed_at"): "not_null",
    ("agg_weather_by_city", "city"): "not_null unique",
    ("agg_air_quality_by_country", "country"): "not_null unique",
}
_REPORT_LINES = " UNION ALL ".join(
    f"SELECT '{relation}', '{column}', '{check}', ({_FAILURES[check].format(relation, column)})"
    for (relation, column), checks in _CHECKED.items()
    for check in checks.split()
)

QUALITY_REPORT_SQL = f"""
WITH {sql.STAGED}, {sql.FACT},
cities AS (FROM city_directory), stg_cities AS (FROM city_directory), stg_weather AS (FROM readings),
fct_weather_readings AS (SELECT *, {sql.READING_ID} AS reading_id FROM fact),
agg_weather_by_city AS (SELECT DISTINCT city, country FROM fact),
agg_air_quality_by_country AS (SELECT DISTINCT country, country_name FROM fact)
SELECT *, failures = 0 AS passed FROM ({_REPORT_LINES}) AS report(relation, column_name, check_name, failures)"""


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landing lines dropped during cleaning and return each with its rejection reason."""
    rejected_df = quarantine_lines(
        read_table(spark, data_dir, "landing_lines"),
        new_work_folder(spark, "quarantine"),
    )
    return rejected_df.select("line_id", "file_name", "reason")


LANDING_QUARANTINE_SQL = rf"""
WITH documents AS (SELECT *, {sql.json_object("line_text")} AS document FROM landing_lines),
records AS (SELECT *, unnest({sql.json_struct("document", "$", schemas.LANDING_RECORD)}) FROM documents)
SELECT line_id, file_name,
    CASE WHEN regexp_full_match(line_text, '[\s\pZ]*') THEN 'blank' WHEN document IS NULL THEN 'not_json'
        WHEN city IS NULL THEN 'no_city' WHEN {sql.parse_minute_timestamp("weather.time")} IS NULL THEN 'bad_time'
        WHEN weather.temperature_2m IS NULL THEN 'no_temperature' END AS reason
FROM records WHERE reason IS NOT NULL"""


def publish_checked_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings that pass validation, quarantine the rest and return both with their outcome."""
    work_dir = new_work_folder(spark, "publishing")
    served = VersionedTable(spark, f"{work_dir}/served")
    quarantine = VersionedTable(spark, f"{work_dir}/quarantine")
    publish_validated(*read_model_inputs(spark, data_dir), served, quarantine)
    outcomes_df = (
        served.read()
        .withColumn("outcome", F.lit(PUBLISHED))
        .unionByName(quarantine.read())
    )
    return outcomes_df.select("city", "observed_at", "country", "outcome")


PUBLISH_CHECKED_READINGS_SQL = f"""
WITH {sql.STAGED}
SELECT r.city, r.observed_at, r.country,
    CASE WHEN count(d.city) = 0 THEN 'unknown_city'
        WHEN count(*) FILTER (d.country = r.country) = 0 THEN 'wrong_country'
        WHEN count(*) FILTER (d.country = r.country) > 1 THEN 'ambiguous_city'
        WHEN r.aqi_category NOT IN {sql.LABELS} THEN 'bad_category' ELSE 'published' END AS outcome
FROM readings r LEFT JOIN city_directory d ON d.city = r.city
GROUP BY r.city, r.observed_at, r.country, r.aqi_category"""


def city_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city config entries that would be polled twice, lack metadata, be double-counted or go unranked."""
    return cities.city_list_audit(
        read_table(spark, data_dir, "city_config"),
        read_table(spark, data_dir, DIRECTORY),
    )


CITY_LIST_AUDIT_SQL = """
WITH facts AS (
    SELECT entry_no, city,
        EXISTS (FROM city_config e WHERE e.city = c.city AND e.entry_no < c.entry_no) AS repeated,
        (SELECT count(*) FROM city_directory d WHERE d.city = c.city) AS matches,
        EXISTS (FROM city_directory d WHERE lower(trim(d.city, ' ')) = lower(trim(c.city, ' '))) AS loosely,
        EXISTS (FROM city_directory d WHERE d.city = c.city AND d.country = c.country) AS in_country,
        (SELECT population FROM city_directory d WHERE d.city = c.city ORDER BY line_no DESC LIMIT 1) AS people
    FROM city_config c),
issues AS (
    SELECT entry_no, city,
        unnest(['repeated', 'unlisted', 'spelling', 'ambiguous', 'wrong_country', 'no_population']) AS issue,
        unnest([repeated, matches = 0, matches = 0 AND loosely, matches > 1, matches > 0 AND NOT in_country,
            matches > 0 AND people IS NULL]) AS applies
    FROM facts)
SELECT entry_no, issue, city FROM issues WHERE applies"""
