"""Convert captured archive API responses, which hold one array per measure, into hourly rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from airshed import schemas
from airshed.functions.json_text import (
    with_pushdown_barrier,
    parse_finite_number,
    parse_json_object,
)
from airshed.functions.times import parse_minute_timestamp
from airshed.operators.cleaning import drop_incomplete
from airshed.operators.lookup import flag_listed
from airshed.operators.polls import (
    AIR,
    ENDPOINTS,
    POLL_KEY,
    WEATHER,
    calls_by_endpoint,
    successful_body,
    get_last_attempts,
)

_ARRAY_FIELDS = ("time", *schemas.HOURLY_MEASURES.names)
_HOUR_COUNT_COLUMNS = ("weather_hours", "air_hours")


def _decode(body: Column, array_fields: Sequence[str] = _ARRAY_FIELDS) -> Column:
    # Parse elements as strings: in an array of doubles, a single "n/a" would make the whole array null.
    hourly_schema = schemas.struct(
        **{name: ArrayType(schemas.TEXT) for name in array_fields}
    )
    return parse_json_object(body, schemas.struct(hourly=hourly_schema))


def _count_hours(body_column: str) -> Column:
    """Return the length of a parsed body's time array, 0 if the array is missing, or null if the call failed."""
    return F.when(
        F.col(body_column).isNotNull(),
        F.coalesce(F.array_size(f"{body_column}.hourly.time"), F.lit(0)),
    )


def cast_measures(hours: DataFrame) -> DataFrame:
    """Cast string measures to numbers. Invalid values become null, and integer measures round half to even."""
    numeric_columns = {}
    for field in schemas.HOURLY_MEASURES:
        number = parse_finite_number(F.col(field.name))
        numeric_columns[field.name] = (
            F.rint(number).try_cast("long")
            if field.dataType == schemas.LONG
            else number
        )
    return hours.withColumns(numeric_columns)


def _explode_arrays(calls: DataFrame, explode: Callable[[Column], Column]) -> DataFrame:
    """Explode ``hourly`` into one row per element of its time array, with the measures at that position."""
    passthrough_columns = calls.drop("hourly").columns
    zipped = F.arrays_zip(
        *(F.coalesce(f"hourly.{name}", F.array()).alias(name) for name in _ARRAY_FIELDS)
    )
    truncated = F.slice(zipped, 1, F.array_size("hourly.time"))
    exploded = calls.select(
        *passthrough_columns, explode(truncated).alias("position", "hour")
    )
    timestamped = exploded.select(
        *passthrough_columns,
        "position",
        parse_minute_timestamp("hour.time").alias("observed_at"),
        "hour.*",
    )
    return cast_measures(timestamped.drop("time"))


def explode_hourly(responses: DataFrame) -> DataFrame:
    """Explode successful responses into hourly rows, keeping the source response id and array position."""
    calls = responses.select(
        "response_id",
        "city",
        "endpoint",
        _decode(successful_body())["hourly"].alias("hourly"),
    )
    hours = _explode_arrays(calls, F.posexplode)
    return hours.select(
        "response_id",
        "position",
        "city",
        "endpoint",
        "observed_at",
        *schemas.HOURLY_MEASURES.names,
    )


def match_endpoints(responses: DataFrame) -> DataFrame:
    """Return one row per fetch and timestamp, with the measures from the last call to each endpoint.

    A shuffle co-locates the two response bodies of a fetch, and only those are parsed, once each. Hours are matched
    in the partition where they are exploded; for duplicate timestamps in a body, the first usable one is kept. Every
    fetch has a row even if it has no timestamps, and each row carries the hour counts of both calls, so both
    :func:`filter_usable_hours` and :func:`summarize_fetches` can be computed from the result.
    """

    def first_usable_reading(
        endpoint: str, measures: StructType, is_usable: Column
    ) -> Column:
        values = F.struct("position", *measures.names)
        return F.min(F.when((F.col("endpoint") == endpoint) & is_usable, values)).alias(
            endpoint
        )

    last_attempts = get_last_attempts(
        calls_by_endpoint(responses, status=F.col("status"), body=F.col("body"))
    )
    bodies = (
        _decode(successful_body(f"{name}.status", f"{name}.body")).alias(name)
        for name in ENDPOINTS
    )
    fetches = last_attempts.withColumn(
        "bodies", with_pushdown_barrier(F.struct(*bodies))
    )
    fetches = fetches.select(
        *POLL_KEY, F.col(f"{WEATHER}.response_id").alias("fetch_id"), "bodies.*"
    )
    hourly_by_endpoint = F.create_map(
        *(part for name in ENDPOINTS for part in (F.lit(name), F.col(f"{name}.hourly")))
    )
    hour_counts = (
        _count_hours(name).alias(count_column)
        for name, count_column in zip(ENDPOINTS, _HOUR_COUNT_COLUMNS)
    )
    calls = fetches.select(
        *POLL_KEY,
        "fetch_id",
        *hour_counts,
        F.explode(hourly_by_endpoint).alias("endpoint", "hourly"),
    )
    by_timestamp = _explode_arrays(calls, F.posexplode_outer).groupBy(
        "fetch_id", "observed_at", *POLL_KEY, *_HOUR_COUNT_COLUMNS
    )
    return by_timestamp.agg(
        first_usable_reading(
            WEATHER, schemas.HOURLY_WEATHER, F.col("temperature_2m").isNotNull()
        ),
        first_usable_reading(AIR, schemas.HOURLY_AIR, F.lit(True)),
    )


def filter_usable_hours(matched: DataFrame) -> DataFrame:
    """Return hourly weather rows with their air quality measures, for fetches where both last calls succeeded."""
    hours = matched.dropna(subset=list(_HOUR_COUNT_COLUMNS)).select(
        *schemas.READING_KEY, "fetch_id", f"{WEATHER}.*", f"{AIR}.*"
    )
    return drop_incomplete(hours.drop("position"))


def join_weather_air(responses: DataFrame) -> DataFrame:
    """Return the usable hourly rows of each fetch. ``fetch_id`` is the response id of its weather call."""
    return filter_usable_hours(match_endpoints(responses))


def keep_earliest_readings(hours: DataFrame) -> DataFrame:
    """Deduplicate overlapping fetches by city and hour, keeping the measures from the earliest fetch."""
    measures = F.struct(*schemas.HOURLY_MEASURES.names)
    earliest = hours.groupBy(*schemas.READING_KEY).agg(
        F.min_by(measures, "fetch_id").alias("measures")
    )
    return earliest.select(*schemas.READING_KEY, "measures.*")


def fetch_report(responses: DataFrame, config: DataFrame) -> DataFrame:
    """Compute :func:`summarize_fetches` directly from the responses, parsing only the time arrays."""
    parsed = responses.withColumn("body", _decode(successful_body(), ["time"]))
    fetches = get_last_attempts(calls_by_endpoint(parsed, hours=_count_hours("body")))
    hour_counts = {
        count_column: F.col(f"{name}.hours")
        for name, count_column in zip(ENDPOINTS, _HOUR_COUNT_COLUMNS)
    }
    return summarize_fetches(fetches.withColumns(hour_counts), config)


def summarize_fetches(matched: DataFrame, config: DataFrame) -> DataFrame:
    """Return one row per fetch with each endpoint's hour count and the outcome, including any rejection reason."""
    fetches = matched.select(*POLL_KEY, *_HOUR_COUNT_COLUMNS).distinct()
    outcome = (
        F.when(~F.col("listed"), "unknown_city")
        .when(F.col("weather_hours").isNull() | F.col("air_hours").isNull(), "failed")
        .when(F.col("weather_hours") == 0, "no_weather")
        .when(F.col("air_hours") == 0, "weather_only")
        .otherwise("complete")
    )
    return flag_listed(fetches, config, "city").select(
        *fetches.columns, outcome.alias("outcome")
    )
