"""Readers and writers for the manually maintained city config (JSON) and city directory (CSV).

Duplicate cities are resolved by file order, so each input can be a single file or a folder of part
files ordered by name. The readers add a sort key to each row, a struct of file name and position,
as ``entry_no`` or ``line_no``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.sources.csv_files import read_csv, write_csv

ENTRIES_PER_FILE = 50_000


def _file_position() -> Column:
    # Multiline JSON and CSV are not splittable, so IDs increase in file order, even on task retries.
    return F.struct(
        F.col("_metadata.file_name"), F.monotonically_increasing_id().alias("position")
    )


def read_city_config(spark: SparkSession, path: str) -> DataFrame:
    """Read the list of cities to poll. Fail on a malformed file instead of silently dropping cities."""
    config_df = (
        spark.read.schema(schemas.CITY)
        .options(multiLine=True, mode="FAILFAST")
        .json(path)
    )
    return config_df.select(_file_position().alias("entry_no"), "*")


def write_city_config(
    config_df: DataFrame, folder: str, entries_per_file: int = ENTRIES_PER_FILE
) -> None:
    """Write the config as JSON arrays of bounded length, ordered by ``entry_no``, which must be unique."""
    entry = F.struct("entry_no", F.struct(*schemas.CITY.names).alias("fields"))
    json_df = (
        config_df.groupBy(F.floor(F.col("entry_no") / entries_per_file).alias("part"))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .orderBy("part")
        .select(F.to_json("entries.fields"))
    )
    json_df.write.option("maxRecordsPerFile", 1).text(folder)


def read_city_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read the city directory with a fixed schema. Duplicates are kept for the data quality checks to detect."""
    return read_csv(spark, path, schemas.CITY_FACTS).select(
        _file_position().alias("line_no"), "*"
    )


def write_city_directory(directory_df: DataFrame, folder: str) -> None:
    """Write the city directory as CSV ordered by ``line_no``, omitting that column."""
    write_csv(directory_df.orderBy("line_no").select(*schemas.CITY_FACTS.names), folder)
