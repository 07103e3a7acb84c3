"""Table maintenance queries: upserts, incremental loads and compaction."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.plans import maintenance
from airshed.queries import sql
from airshed.session import new_work_folder
from airshed.sources.tables import read_table, table_path

# Rows ingested at or after this cutoff belong to the morning load; all others belong to the night load.
MORNING_LOAD_FROM = datetime(2026, 6, 1, 6, 7, tzinfo=timezone.utc)


def upsert_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the current readings table, upsert the landing records, and return the result."""
    readings = maintenance.CurrentReadings(
        spark, new_work_folder(spark, "current-readings")
    )
    readings.start_from(read_table(spark, data_dir, "processed_readings"))
    return readings.merge(read_table(spark, data_dir, "landing_records"))


UPSERT_LANDING_SQL = f"""
WITH {sql.PROCESSED}, {sql.READINGS},
stored AS (SELECT * EXCLUDE (aqi_category) FROM ({sql.select_latest("processed")})),
changed AS (
    SELECT r.*, if(s.city IS NULL, 'inserted', 'updated') AS action
    FROM readings r LEFT JOIN stored s ON s.city = r.city AND s.observed_at = r.observed_at
    WHERE s.city IS NULL OR r.ingested_at > coalesce(s.ingested_at, '-infinity'))
FROM changed UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN changed USING (city, observed_at)"""


def merge_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the history measures table, upsert the newly fetched hourly rows, and return the result."""
    measures = maintenance.HistoryMeasures(
        spark, new_work_folder(spark, "history-measures")
    )
    measures.start_from(read_table(spark, data_dir, "hourly_history"))
    return measures.merge(
        *(
            read_table(spark, data_dir, name)
            for name in ("archive_responses", "city_config")
        )
    )


MERGE_BACKFILL_SQL = f"""
WITH {sql.HISTORY}, {sql.FETCHED},
stored AS (SELECT city, observed_at, {sql.HOURLY_MEASURES} FROM history),
changed AS (FROM fetched EXCEPT FROM stored)
SELECT *, 'inserted' AS action FROM changed ANTI JOIN stored USING (city, observed_at)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN stored USING (city, observed_at)
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN changed USING (city, observed_at)"""


def incremental_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart from the night load, update it with the morning load, and return it."""
    processed = read_table(spark, data_dir, "processed_readings")
    ingested_at = F.col("ingested_at")
    mart = maintenance.DailyMart(spark, new_work_folder(spark, "daily-mart"))
    mart.merge(
        processed.filter(ingested_at.isNull() | (ingested_at < MORNING_LOAD_FROM))
    )
    return mart.merge(processed.filter(ingested_at >= MORNING_LOAD_FROM))


INCREMENTAL_DAILY_MART_SQL = f"""
WITH {sql.STAGED}
SELECT city, observed_at::DATE AS day, count(*) AS reading_count, avg(temperature_2m) AS avg_temperature_c,
    min(temperature_2m) AS min_temperature_c, max(temperature_2m) AS max_temperature_c, avg(pm2_5) AS avg_pm2_5,
    max(observed_at) AS latest_observed_at
FROM readings GROUP BY ALL"""


def compact_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the processed store into a new folder partitioned by day; report daily row counts before and after."""
    processed_dir = table_path(data_dir, "processed_readings")
    return maintenance.compact_processed(
        spark, processed_dir, new_work_folder(spark, "compacted")
    )


COMPACT_PROCESSED_SQL = f"""
WITH {sql.STAGED}
FROM (SELECT observed_at::DATE AS day, count(*) AS rows_before FROM processed GROUP BY day)
JOIN (
    SELECT observed_at::DATE AS day, count(*) AS rows_after, count(DISTINCT city) AS cities,
        count(european_aqi) AS rows_with_aqi, max(ingested_at) AS latest_ingested_at
    FROM readings GROUP BY day) USING (day)"""
