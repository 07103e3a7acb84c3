"""Incremental upserts and compaction of stored readings, without a full reload.

Merges commit atomically, so an interruption loses no data and a rerun completes the merge.
Each time partition can be split into ``buckets`` by city, so merging a few cities rewrites little data.
About one bucket per gigabyte in a partition works well; the bucket count does not affect results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.times import DAY, utc_day
from airshed.operators.archive import keep_earliest_readings, join_weather_air
from airshed.operators.cleaning import extract_valid_readings
from airshed.operators.incremental import SlotTable, init_upsert_table, upsert
from airshed.operators.latest import get_latest_readings
from airshed.operators.rollups import daily_readings
from airshed.session import scratch_space
from airshed.sources.files import Folder
from airshed.sources.processed import read_processed
from airshed.sources.versioned import VersionedTable


class CurrentReadings:
    """Table with one row per live reading, maintained by upserting new landing records."""

    def __init__(self, spark: SparkSession, folder: str, period_s: int = DAY):
        self.table = VersionedTable(spark, folder, "observed_at", period_s)

    def start_from(self, processed: DataFrame, buckets: int = 1) -> None:
        init_upsert_table(
            self.table, get_latest_readings(processed.drop("aqi_category")), buckets
        )

    def merge(self, records: DataFrame) -> DataFrame:
        """Upsert readings, keeping the most recently ingested version of each, and return the table."""
        new_ingested_at = F.col("new.ingested_at")
        old_ingested_at = F.col("old.ingested_at")
        is_newer = F.coalesce(
            new_ingested_at > old_ingested_at, new_ingested_at.isNotNull()
        )
        return upsert(
            self.table,
            get_latest_readings(extract_valid_readings(records)),
            schemas.READING_KEY,
            is_newer,
        )


class HistoryMeasures:
    """Table of hourly history measures, maintained by upserting new archive responses."""

    def __init__(self, spark: SparkSession, folder: str, period_s: int = 30 * DAY):
        self.table = VersionedTable(spark, folder, "observed_at", period_s)

    def start_from(self, history: DataFrame, buckets: int = 1) -> None:
        init_upsert_table(
            self.table,
            history.select(*schemas.READING_KEY, *schemas.HOURLY_MEASURES.names),
            buckets,
        )

    def merge(self, responses: DataFrame, config: DataFrame) -> DataFrame:
        """Upsert missing hours and revised values, including nulls, for the configured cities; return the table."""
        # Join the city list last to avoid skew: partitioning by city alone would parse a hot city in a single task.
        updates = keep_earliest_readings(join_weather_air(responses)).join(
            config, "city", "left_semi"
        )
        return upsert(
            self.table, updates, schemas.READING_KEY, F.col("new") != F.col("old")
        )


class DailyMart:
    """Daily aggregates per city. Each batch recomputes only the affected city-days."""

    def __init__(self, spark: SparkSession, folder: str):
        self.readings = SlotTable.of_readings(
            VersionedTable(spark, f"{folder}/readings", "observed_at")
        )
        self.days = SlotTable(
            VersionedTable(spark, f"{folder}/days", "latest_observed_at"), DAY
        )

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a batch of processed readings and return the mart. The merge is idempotent."""
        self.readings.add(get_latest_readings(batch.select(*schemas.READING.names)))
        with scratch_space(batch.sparkSession):
            self.days.follow(self.readings, daily_readings)
        return self.days.read()


def compact_processed(
    spark: SparkSession, folder: str, output_folder: str
) -> DataFrame:
    """Write a deduplicated, compacted copy of the processed store, partitioned by day; return per-day statistics.

    ``output_folder`` must not exist. The source is not modified, so switch to the copy after this returns.
    """
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(f"there is no processed store at {folder}")
    source_df = read_processed(spark, folder)
    day = utc_day("observed_at").alias("day")
    deduplicated = get_latest_readings(source_df).select("*", day)
    rebalanced = deduplicated.hint("rebalance", "day").sortWithinPartitions(
        "day", *schemas.READING_KEY
    )
    rebalanced.write.partitionBy("day").parquet(output_folder)

    output_df = spark.read.schema(deduplicated.schema).parquet(output_folder)
    output_stats = output_df.groupBy("day").agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("city").alias("cities"),
        F.count("european_aqi").alias("rows_with_aqi"),
        F.max("ingested_at").alias("latest_ingested_at"),
    )
    return (
        source_df.groupBy(day)
        .agg(F.count("*").alias("rows_before"))
        .join(output_stats, "day", "left")
    )
