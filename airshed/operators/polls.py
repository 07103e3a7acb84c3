"""Pair the captured API responses from a poll's two endpoints and nest them into landing records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed import schemas
from airshed.functions.json_text import is_json_object, parse_json_object

WEATHER, AIR = "weather", "air_quality"
ENDPOINTS = (WEATHER, AIR)
POLL_KEY = ("city", "ingested_at")
FIRST_ERROR_STATUS = 400

# Combines the fields of both endpoints, so that every response body is parsed with the same schema.
_COMBINED_BLOCK_SCHEMA = StructType(
    list(dict.fromkeys([*schemas.WEATHER_BLOCK, *schemas.AIR_BLOCK]))
)


def successful_body(status_col: str = "status", body_col: str = "body") -> Column:
    """Return the body of a successful call, or null for a timeout, an HTTP error or a malformed body."""
    return F.when(
        (F.col(status_col) < FIRST_ERROR_STATUS) & is_json_object(body_col),
        F.col(body_col),
    )


def parse_current_block(body: Column | str, block_schema: StructType) -> Column:
    """Parse the ``current`` object of a response body with the given schema; return null if it is missing."""
    return parse_json_object(body, schemas.struct(current=block_schema))["current"]


def calls_by_endpoint(responses: DataFrame, **extra_fields: Column) -> DataFrame:
    """Return one row per call, with a struct of ``response_id`` and ``extra_fields`` in its endpoint's column.

    Include only the fields that are needed, since :func:`get_last_attempts` shuffles them.
    """
    call = F.struct(
        "response_id", *(value.alias(name) for name, value in extra_fields.items())
    )
    endpoint_cols = (
        F.when(F.col("endpoint") == name, call).alias(name) for name in ENDPOINTS
    )
    return responses.select(*POLL_KEY, *endpoint_cols)


def current_calls(
    responses: DataFrame, schema: StructType = _COMBINED_BLOCK_SCHEMA
) -> DataFrame:
    """Apply :func:`calls_by_endpoint` to polls, including each call's ``succeeded`` flag and ``current`` fields."""
    checked = responses.withColumn("body", successful_body())
    return calls_by_endpoint(
        checked,
        succeeded=F.col("body").isNotNull(),
        current=parse_current_block("body", schema),
    )


def succeeded(endpoint: str) -> Column:
    """Return whether a poll's call to the endpoint was made and succeeded."""
    return F.coalesce(f"{endpoint}.succeeded", F.lit(False))


def get_last_attempts(calls: DataFrame) -> DataFrame:
    """Return one row per poll with the last call to each endpoint, even if only an earlier attempt succeeded."""
    return calls.groupBy(*POLL_KEY).agg(
        *(F.max(name).alias(name) for name in ENDPOINTS)
    )


def assemble_landing(responses: DataFrame, config: DataFrame) -> DataFrame:
    """Build one landing record per poll and config entry for its city, with a ``skip_reason`` if it is unusable."""

    def build_block(endpoint: str, schema: StructType) -> Column:
        return F.struct(*(f"{endpoint}.current.{name}" for name in schema.names)).alias(
            endpoint
        )

    polls = get_last_attempts(current_calls(responses)).select(
        *POLL_KEY,
        build_block(WEATHER, schemas.WEATHER_BLOCK),
        build_block(AIR, schemas.AIR_BLOCK),
        F.coalesce(
            *(F.when(~succeeded(name), f"{name}_failed") for name in ENDPOINTS)
        ).alias("failure"),
    )
    entries = config.select(*schemas.CITY.names, F.lit(True).alias("listed"))
    skip_reason = F.when(F.col("listed"), F.col("failure")).otherwise("unknown_city")
    return polls.join(entries, "city", "left").select(
        *schemas.LANDING_RECORD.names, skip_reason.alias("skip_reason")
    )


def find_skipped_polls(assembled: DataFrame) -> DataFrame:
    """Return one row per poll and city that :func:`assemble_landing` marked as unusable."""
    return (
        assembled.filter(F.col("skip_reason").isNotNull())
        .select(*POLL_KEY, "skip_reason")
        .distinct()
    )
