"""Streaming job that finalizes hourly window aggregates with bounded state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.times import (
    DAY,
    HOUR,
    add_seconds,
    hour_start,
    seconds_between,
    time_bucket,
)
from airshed.operators.incremental import append_to
from airshed.operators.latest import get_latest_readings
from airshed.operators.rollups import hourly_readings
from airshed.operators.timeline import with_next_timestamp
from airshed.session import (
    cached,
    materialize,
    run_concurrently,
    scratch_space,
    create_local_df,
)
from airshed.sources.versioned import VersionedTable
from airshed.streaming.job import BEFORE_FIRST_BATCH, is_batch_committed
from airshed.streaming.readings import ReadingsJob

# With fewer cities than this, a single incorrect watermark could skew the median.
MIN_QUORUM_CITIES = 3


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _timestamp_literal(epoch_s: int | None) -> Column:
    return F.timestamp_seconds(F.lit(epoch_s).cast("long"))


def _compute_global_watermark(
    readings_df: DataFrame, prev_watermark_s: int | None
) -> int | None:
    """Return the latest full hour reached by more than half of the city watermarks. The result never decreases."""
    hours_df = (
        readings_df.select("city", time_bucket("clock", HOUR).alias("hour"))
        .dropna()
        .distinct()
    )
    n_cities, median_hour = hours_df.agg(
        F.count("*"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hour)")
    ).first()
    if n_cities < MIN_QUORUM_CITIES or (
        prev_watermark_s is not None and median_hour * HOUR < prev_watermark_s
    ):
        return prev_watermark_s
    return int(median_hour) * HOUR


class ClosedHours(ReadingsJob):
    """Emit each city's hourly window once, ``allowance_s`` after it ends, and route late records to a side output.

    Each city has its own watermark (the ``clock`` column): the maximum of ``least(observed_at, ingested_at)`` over
    readings that follow another within ``max_lead_s``, so an isolated bad timestamp cannot advance it.
    An idle city's remaining windows close once the global watermark, the hour that most cities have reached,
    is ``idle_s`` past their deadline. Bad timestamps affect other cities only if they skew most city watermarks.

    A record is late if its window is closed or it was ingested after the window's deadline. A record also goes to the
    side output if it is more than ``max_lead_s`` ahead of its ingestion time, or of a watermark that has advanced
    since it arrived. State holds only the readings of open windows. Spark's built-in watermark is not used because
    it would drop late records instead of exposing them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowance_s: int = HOUR,
        max_lead_s: int = DAY,
        period_s: int = DAY,
        idle_s: int = DAY,
    ):
        super().__init__(spark, folder, period_s)
        self.allowance_s = allowance_s
        self.max_lead_s = max_lead_s
        self.idle_s = idle_s
        self._open = self.table("open")
        self._closed, self._late = self.table("closed", "hour_start"), self.table(
            "late", "ingested_at"
        )
        self._draining = False

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process the backlog with watermarks frozen, so the result does not depend on batch boundaries."""
        self._draining = True
        try:
            self.start(stream_df, availableNow=True).awaitTermination()
        finally:
            self._draining = False
        with scratch_space(self.spark):
            if not self._open.exists():
                self.apply(
                    create_local_df(self.spark, [], self.prepare(stream_df).schema),
                    BEFORE_FIRST_BATCH,
                )
            self._settle()
        return self.result()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self._open, batch_id):
            last_id = self._open.version().notes.get("batch")
            # Finish any partially committed output from the same state before appending new records.
            if last_id is not None and (
                is_batch_committed(self._late, last_id)
                or is_batch_committed(self._closed, last_id)
            ):
                self._settle()
            incoming_df = batch_df.withColumns(
                {"new": F.lit(True), "clock": F.lit(None).cast("timestamp")}
            )
            self._open.append(incoming_df, batch=batch_id)
        if not self._draining:
            self._settle()

    def _clocks(self, readings_df: DataFrame) -> DataFrame:
        timestamped_df = readings_df.dropna(subset="ingested_at")
        event_times_df = timestamped_df.select(
            "city", F.least("observed_at", "ingested_at").alias("at")
        )
        candidates_df = with_next_timestamp(
            event_times_df.distinct(), "at", "next"
        ).filter(seconds_between("at", "next") <= self.max_lead_s)
        return candidates_df.groupBy("city").agg(F.max("next").alias("reached"))

    def _settle(self) -> None:
        """Classify new records, advance the watermarks and emit the windows that have closed."""
        metadata = self._open.version().notes
        if metadata.get("settled") == metadata["batch"]:
            return

        def append_once(table: VersionedTable, df: DataFrame) -> None:
            if not is_batch_committed(table, metadata["batch"]):
                append_to(table, df, batch=metadata["batch"])

        def exceeds_max_lead(reference_time: Column | str) -> Column:
            return seconds_between(reference_time, "observed_at") > self.max_lead_s

        def is_window_closed(global_watermark_s: int | None) -> Column:
            return _null_to_false(
                F.greatest(
                    "clock",
                    add_seconds(_timestamp_literal(global_watermark_s), -self.idle_s),
                )
                > deadline
            )

        state_df = self._open.read()
        prev_global_watermark = metadata.get("shared_clock")
        columns = state_df.drop("new", "clock").columns
        records_df = state_df.drop("clock").join(
            state_df.select("city", "clock").dropna().distinct(), "city", "left"
        )
        deadline = add_seconds(hour_start("observed_at"), HOUR + self.allowance_s)
        is_rejected = is_window_closed(prev_global_watermark) | _null_to_false(
            (F.col("ingested_at") > deadline) | exceeds_max_lead("ingested_at")
        )

        with cached(
            get_latest_readings(records_df.filter(~is_rejected), new=F.min("new"))
        ) as on_time_df:
            has_advanced = F.col("reached").isNotNull() & ~_null_to_false(
                F.col("reached") <= F.col("clock")
            )
            readings_df = on_time_df.join(
                materialize(self._clocks(on_time_df)), "city", "left"
            ).withColumns(
                {"moved": has_advanced, "clock": F.greatest("clock", "reached")}
            )
            global_watermark = _compute_global_watermark(
                readings_df, prev_global_watermark
            )
            advanced_since_arrival = ~F.col("new") & (
                F.col("moved") | F.lit(global_watermark != prev_global_watermark)
            )
            is_future_dated = advanced_since_arrival & _null_to_false(
                exceeds_max_lead(
                    F.greatest("clock", _timestamp_literal(global_watermark))
                )
            )
            is_closed = is_window_closed(global_watermark)
            side_output_df = (
                records_df.filter(is_rejected)
                .select(columns)
                .union(readings_df.filter(is_future_dated).select(columns))
            )
            run_concurrently(
                self.spark,
                lambda: append_once(self._late, side_output_df),
                lambda: append_once(
                    self._closed, hourly_readings(readings_df.filter(is_closed))
                ),
            )
            # Commit state last, so a replay after a failure starts from the same state and writes any missing output.
            open_df = readings_df.filter(~is_closed & ~is_future_dated).withColumn(
                "new", F.lit(False)
            )
            self._open.replace(
                open_df.select(state_df.columns),
                settled=metadata["batch"],
                shared_clock=global_watermark,
            )

    def result(self) -> DataFrame:
        return self._closed.read()

    def late_records(self) -> DataFrame:
        """Return the side output of late and future-dated records."""
        return self._late.read()

    def open_readings(self) -> DataFrame:
        return self._open.read().drop("new", "clock")
