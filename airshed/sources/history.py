"""Storage for the hourly history."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.times import month_start
from airshed.operators.history import build_outline
from airshed.session import run_concurrently
from airshed.sources.csv_files import write_csv
from airshed.sources.editions import Editions
from airshed.sources.tables import write_and_read_back


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read only city attributes, timestamps and measures; derived columns are cheaper to recompute than to read."""
    return spark.read.schema(schemas.HISTORY).parquet(path)


@dataclass(frozen=True)
class StoredHistory:
    """One edition of the history. Its ``folder`` contains four tables, which are replaced in one atomic commit:

    - ``history``: Parquet sorted by city and time, so filtering by city skips most row groups.
    - ``history_csv``: a CSV copy with a header row.
    - ``by_month``: the measures partitioned by month, so date range queries can prune partitions.
    - ``outline``: a summary of the available cities, countries and months.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def current(cls, spark: SparkSession, base_path: str) -> "StoredHistory":
        """Return the latest committed edition under ``base_path``."""
        return cls(spark, Editions(spark, base_path).current())

    def write_ordered(self, history_df: DataFrame) -> DataFrame:
        """Write the history sorted by city and time, and read it back. A large city can span range partitions."""
        return write_and_read_back(
            history_df.orderBy(*schemas.READING_KEY), f"{self.folder}/history"
        )

    def write_copies(self, sorted_df: DataFrame) -> None:
        """Write the derived ``history_csv``, ``by_month`` and ``outline`` tables."""
        by_month_df = sorted_df.select(
            *schemas.HISTORY.names, month_start("observed_at").alias("month_start")
        )
        by_month_df = by_month_df.hint("rebalance", "month_start").sortWithinPartitions(
            "month_start", *schemas.READING_KEY
        )
        run_concurrently(
            self.spark,
            lambda: write_csv(sorted_df, f"{self.folder}/history_csv"),
            lambda: by_month_df.write.partitionBy("month_start").parquet(
                f"{self.folder}/by_month"
            ),
            lambda: build_outline(sorted_df).write.parquet(f"{self.folder}/outline"),
        )

    def outline(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/outline")

    def months_around(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the months that overlap the date range, or the full history if either bound is missing."""
        if not (first_day and last_day):
            return read_history(self.spark, f"{self.folder}/history")
        in_range = F.col("month_start").between(first_day.replace(day=1), last_day)
        return (
            read_history(self.spark, f"{self.folder}/by_month")
            .filter(in_range)
            .drop("month_start")
        )
