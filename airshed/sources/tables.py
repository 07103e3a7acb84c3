"""Plain Parquet tables. Each input is a file or folder named ``<table>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from airshed import schemas

TABLE_SCHEMAS = {
    "city_config": schemas.CITY_CONFIG,
    "city_directory": schemas.CITY_DIRECTORY,
    "poll_responses": schemas.RESPONSE,
    "archive_responses": schemas.RESPONSE,
    "landing_lines": schemas.LANDING_LINE,
    "landing_records": schemas.LANDING_RECORD,
    "processed_readings": schemas.READING,
    "hourly_history": schemas.HISTORY,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **rate_limits: int
) -> DataFrame:
    """Stream the table's existing and new files. ``rate_limits`` are Spark options such as ``maxBytesPerTrigger``."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    path_glob = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**rate_limits)
        .parquet(path_glob)
    )


def write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a DataFrame backed by the written files."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
