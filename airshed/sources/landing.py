"""Readers and writers for the landing zone: JSON Lines files with one nested record per city and poll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.json_text import (
    with_pushdown_barrier,
    is_json_object,
    parse_json_object,
)
from airshed.sources.files import Folder


def with_record(lines_df: DataFrame, text_column: str) -> DataFrame:
    """Add a ``record`` column parsed with the landing schema, or null if the line is not a single JSON object.

    Spark's JSON source would also accept lines that contain an array or have trailing text.
    """
    record = F.when(
        is_json_object(text_column),
        parse_json_object(text_column, schemas.LANDING_RECORD),
    )
    return lines_df.withColumn("record", with_pushdown_barrier(record))


def _parse_records(lines_df: DataFrame) -> DataFrame:
    return (
        with_record(lines_df, "value")
        .filter(F.col("record").isNotNull())
        .select("record.*")
    )


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read all landing records, skipping lines that are not JSON objects."""
    return _parse_records(spark.read.text(folder))


def stream_landing(spark: SparkSession, folder: str, **rate_limits: int) -> DataFrame:
    """Stream landing records, passing ``rate_limits`` as Spark source options. Create the folder if it is missing."""
    Folder(spark, folder).create()
    return _parse_records(spark.readStream.options(**rate_limits).text(folder))


def write_landing(records_df: DataFrame, folder: str) -> None:
    """Append records as new files without modifying existing ones."""
    records_df.select(*schemas.LANDING_RECORD.names).write.mode("append").json(folder)


def restore_landing(lines_df: DataFrame, folder: str) -> None:
    """Append archived or repaired lines verbatim to the landing zone for reprocessing."""
    lines_df.select("line_text").write.mode("append").text(folder)
