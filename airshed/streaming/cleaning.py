"""Streaming job that cleans landing records and appends them to the processed store."""

import logging

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.cleaning import extract_valid_readings, with_aqi_category
from airshed.operators.latest import get_latest_readings
from airshed.sources.processed import append_processed, read_processed
from airshed.streaming.job import StreamJob

log = logging.getLogger(__name__)


class LandingCleaner(StreamJob):
    """Append each batch's cleaned readings, deduplicated by key, to the processed store.

    Late data is never dropped. Duplicates from repeated polls and replayed batches are resolved on read by
    keeping the latest ingestion. ``rows_written`` maps each batch ID in this run to its row count.
    """

    def __init__(self, spark: SparkSession, folder: str, processed_folder: str):
        super().__init__(spark, folder)
        self.processed_folder = processed_folder
        self.rows_written: dict[int, int] = {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return extract_valid_readings(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        row_count = 0
        if not batch_df.isEmpty():
            row_count = append_processed(
                with_aqi_category(get_latest_readings(batch_df)), self.processed_folder
            )
        self.rows_written[batch_id] = row_count
        log.info(
            "batch %d added %d readings to %s",
            batch_id,
            row_count,
            self.processed_folder,
        )

    def result(self) -> DataFrame:
        return get_latest_readings(read_processed(self.spark, self.processed_folder))
