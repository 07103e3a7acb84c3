"""Streaming job that joins weather and air quality responses by poll."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.times import parse_second_timestamp
from airshed.operators.incremental import append_to, read_reduced
from airshed.operators.polls import (
    AIR,
    POLL_KEY,
    WEATHER,
    current_calls,
    get_last_attempts,
    succeeded,
)
from airshed.streaming.job import StreamJob

_OUTPUT_MEASURES = schemas.struct(temperature_2m=schemas.DOUBLE, pm2_5=schemas.DOUBLE)


class EndpointPairs(StreamJob):
    """Maintain one row per poll with each endpoint's latest response and whether both succeeded.

    The input is the union of the two streams. The last attempt per endpoint is stored for each poll, so responses
    can arrive in any batch or run. A stream-stream outer join could neither wait indefinitely nor retract a row
    when a retry arrives.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return current_calls(
            stream_df.filter(
                F.col("city").isNotNull() & F.col("endpoint").isin(WEATHER, AIR)
            ),
            _OUTPUT_MEASURES,
        )

    @staticmethod
    def _reduce(calls_df: DataFrame) -> DataFrame:
        return get_last_attempts(calls_df).withColumn(
            "polled_at", parse_second_timestamp("ingested_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        append_to(
            self.table("polls", "polled_at"), self._reduce(batch_df), self._reduce
        )

    def result(self) -> DataFrame:
        is_complete = succeeded(WEATHER) & succeeded(AIR)
        polls_df = read_reduced(self.table("polls", "polled_at"), self._reduce)
        return polls_df.select(
            *POLL_KEY,
            F.col(f"{WEATHER}.response_id").alias("weather_response_id"),
            F.col(f"{AIR}.response_id").alias("air_response_id"),
            is_complete.alias("complete"),
            F.when(is_complete, F.col(f"{WEATHER}.current.temperature_2m")).alias(
                "temperature_2m"
            ),
            F.when(is_complete, F.col(f"{AIR}.current.pm2_5")).alias("pm2_5"),
        )
