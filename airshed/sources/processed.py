"""The processed store: cleaned readings in append-only Parquet, which may contain duplicate keys."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.times import within_days
from airshed.session import create_local_df
from airshed.sources.files import Folder


def append_processed(readings_df: DataFrame, folder: str) -> int:
    """Append the readings and return the row count observed during the write."""
    observation = Observation()
    observed_df = readings_df.select(*schemas.READING.names).observe(
        observation, F.count("*").alias("rows")
    )
    observed_df.write.mode("append").parquet(folder)
    return observation.get["rows"]


def _prune_day_paths(
    store: Folder, first_day: date | None, last_day: date | None
) -> list[str]:
    """Return the paths to scan, excluding compacted day partitions outside the date range."""
    names = store.names() if first_day or last_day else []
    lower = f"day={first_day or date.min}"
    upper = f"day={last_day or date.max}"
    out_of_range = {
        name for name in names if name.startswith("day=") and not lower <= name <= upper
    }
    if not out_of_range:
        return [store.path] if store.exists() else []
    return [
        f"{store.path}/{name}"
        for name in names
        if name not in out_of_range and not name.startswith(("_", "."))
    ]


def read_processed(
    spark: SparkSession,
    folder: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read both compacted and newly appended readings. Return an empty DataFrame if the store does not exist.

    The date range is inclusive and in UTC. Compacted day partitions outside it are pruned before file listing.
    """
    paths = _prune_day_paths(Folder(spark, folder), first_day, last_day)
    if not paths:
        return create_local_df(spark, [], schemas.READING)
    readings_df = (
        spark.read.schema(schemas.READING)
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )
    return readings_df.filter(within_days("observed_at", first_day, last_day))
