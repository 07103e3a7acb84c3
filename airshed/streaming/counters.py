"""Data quality counters for the landing stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.times import (
    DAY,
    HOUR,
    hour_start,
    parse_minute_timestamp,
    parse_second_timestamp,
    seconds_between,
)
from airshed.operators.incremental import merge_into
from airshed.operators.lookup import flag_listed
from airshed.streaming.job import StreamJob, is_batch_committed

LATE_AFTER_S = HOUR
COUNTERS = (
    "records",
    "null_city",
    "unknown_city",
    "bad_time",
    "no_temperature",
    "no_aqi",
    "late",
)


def _sum_counters(counts: DataFrame, *keys: str) -> DataFrame:
    counter_columns = (name for name in COUNTERS if name in counts.columns)
    return counts.groupBy("hour_start", *keys).agg(
        *(F.sum(name).alias(name) for name in counter_columns)
    )


class QualityCounters(StreamJob):
    """Count records and failures of each data quality check per ingestion hour. A record can fail several checks."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        directory: DataFrame,
        period_s: int = DAY,
    ):
        super().__init__(spark, folder, period_s)
        self.directory = directory

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamps = {
            "observed_at": parse_minute_timestamp("weather.time"),
            "ingested_at": parse_second_timestamp("ingested_at"),
        }
        conditions = {
            "records": F.lit(True),
            "null_city": F.isnull("city"),
            "bad_time": F.isnull("observed_at"),
            "no_temperature": F.isnull("weather.temperature_2m")
            | F.isnan("weather.temperature_2m"),
            "no_aqi": F.isnull("air_quality.european_aqi"),
            "late": seconds_between("observed_at", "ingested_at") > LATE_AFTER_S,
        }
        return stream_df.withColumns(timestamps).select(
            hour_start("ingested_at").alias("hour_start"),
            "city",
            *(
                F.when(condition, 1).otherwise(0).alias(name)
                for name, condition in conditions.items()
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counters_table = self.table("counters", "hour_start")
        if is_batch_committed(counters_table, batch_id):
            return
        # Pre-aggregate to one row per city and hour so that hot keys do not skew the directory lookup.
        city_counts_df = flag_listed(
            _sum_counters(batch_df, "city"), self.directory, "city"
        )
        unknown_count = F.when(
            F.col("city").isNotNull() & ~F.col("listed"), F.col("records")
        ).otherwise(0)
        merge_into(
            counters_table,
            city_counts_df.withColumn("unknown_city", unknown_count),
            _sum_counters,
            batch=batch_id,
        )

    def result(self) -> DataFrame:
        return self.table("counters", "hour_start").read()
