"""Base class and shared helpers for streaming jobs.

The checkpoint tracks processed files, and each micro-batch is merged into Parquet tables. Corrections can
arrive at any time, so most jobs have unbounded state, which they keep in tables rather than in Spark's
state store. Each batch appends its changes, and duplicate keys are resolved at read time (merge-on-read).
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.times import DAY, HOUR
from airshed.operators.incremental import SlotTable
from airshed.session import scratch_space, create_local_df
from airshed.sources.versioned import VersionedTable

BEFORE_FIRST_BATCH = -1


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the table's ``batch`` metadata records this batch, which Spark may replay after a restart."""
    committed_id = table.version().notes.get("batch")
    if committed_id is not None and committed_id > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of its checkpoint, which must have been lost or replaced"
        )
    return committed_id == batch_id


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under ``folder``.

    ``period_s`` is the time span of a table partition. It must be a whole number of hours and cannot change
    once data has been written to the folder.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, period_s: int = DAY):
        if period_s <= 0 or period_s % HOUR:
            raise ValueError(f"a period is a whole number of hours, not {period_s} s")
        self.spark = spark
        self.folder = folder
        self.period_s = period_s
        self._tables: dict[str, VersionedTable] = {}

    def table(
        self, name: str, time_column: str | None = None, slot_s: int = HOUR
    ) -> VersionedTable:
        """Return one of the job's tables. The first call for a name determines its partitioning."""
        if name not in self._tables:
            period_s = math.lcm(self.period_s, slot_s)
            self._tables[name] = VersionedTable(
                self.spark, f"{self.folder}/{name}", time_column, period_s
            )
        return self._tables[name]

    def slots(self, name: str, time_column: str, slot_s: int = HOUR) -> SlotTable:
        return SlotTable(self.table(name, time_column, slot_s), slot_s)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``, where Spark can still prune the source scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, stream_df: DataFrame, keep_versions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the streaming query with a Spark trigger, such as ``processingTime="5 minutes"``.

        If ``keep_versions`` is set, files written by this run are deleted once they are that many versions out of date.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(self.spark):
                self.apply(batch_df, batch_id)
            if keep_versions is not None:
                for table in self._tables.values():
                    table.expire(keep_versions)

        writer = self.prepare(stream_df).writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new files, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No input files have arrived yet, so initialize the tables with an empty batch.
            self.apply(
                create_local_df(self.spark, [], self.prepare(stream_df).schema),
                BEFORE_FIRST_BATCH,
            )
            return self.result()
