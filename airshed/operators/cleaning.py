"""Convert nested landing records to flat, typed readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from airshed import schemas
from airshed.functions.bands import aqi_category
from airshed.functions.json_text import with_pushdown_barrier
from airshed.functions.times import parse_minute_timestamp, parse_second_timestamp
from airshed.operators.latest import get_latest_readings
from airshed.sources.landing import with_record


def _clean_measure(field: StructField) -> Column:
    block = "weather" if field.name in schemas.WEATHER_BLOCK.names else "air_quality"
    value = F.col(f"{block}.{field.name}")
    cleaned = (
        value.try_cast("int")
        if field.dataType == schemas.INT
        else F.nanvl(value, F.lit(None))
    )
    return cleaned.alias(field.name)


def flatten_readings(records: DataFrame) -> DataFrame:
    """Flatten each record into one row. Invalid timestamps, NaN and integers that overflow 32 bits become null."""
    return records.select(
        "city",
        "country",
        *(F.nanvl(name, F.lit(None)).alias(name) for name in ("latitude", "longitude")),
        with_pushdown_barrier(parse_minute_timestamp("weather.time")).alias(
            "observed_at"
        ),
        *map(_clean_measure, schemas.LIVE_MEASURES.fields),
        parse_second_timestamp("ingested_at").alias("ingested_at"),
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows without a city, a timestamp or a temperature; air quality measures may be null."""
    return df.dropna(subset=list(schemas.REQUIRED_COLUMNS))


def extract_valid_readings(records: DataFrame) -> DataFrame:
    """Return valid records as flat rows, without deduplicating. Also supports streaming DataFrames."""
    return drop_incomplete(flatten_readings(records))


def with_aqi_category(readings: DataFrame) -> DataFrame:
    return readings.withColumn("aqi_category", aqi_category())


def clean_readings(records: DataFrame) -> DataFrame:
    """Return the latest valid reading per city and observation time, with its AQI category."""
    return with_aqi_category(get_latest_readings(extract_valid_readings(records)))


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rows whose ``line_text`` cleaning would reject, each with the first ``reason`` that applies."""
    reason = (
        F.when(F.col("line_text").rlike(r"(?U)\A\s*\z"), "blank")
        .when(F.col("record").isNull(), "not_json")
        .when(F.col("record.city").isNull(), "no_city")
        .when(parse_minute_timestamp("record.weather.time").isNull(), "bad_time")
        .when(F.col("record.weather.temperature_2m").isNull(), "no_temperature")
    )
    checked = with_record(lines, "line_text").select(
        *lines.columns, reason.alias("reason")
    )
    return checked.filter(F.col("reason").isNotNull())
