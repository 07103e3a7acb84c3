"""Streaming jobs that maintain the current readings and their derived tables from landing records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.times import DAY, HOUR, time_bucket
from airshed.operators import models
from airshed.operators.cleaning import extract_valid_readings, with_aqi_category
from airshed.operators.incremental import SlotTable, append_to, read_reduced
from airshed.operators.latest import (
    READING_PRECEDENCE,
    greatest_per_key,
    get_latest_readings,
)
from airshed.operators.rollups import (
    WINDOW_HOURS,
    hourly_pm25,
    hourly_readings,
    sliding_pm25,
)
from airshed.sources.versioned import UNDATED
from airshed.streaming.job import StreamJob, is_batch_committed


class ReadingsJob(StreamJob):
    """Base class for jobs that process the valid records of the landing stream."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_valid_readings(stream)

    def store_readings(self, batch: DataFrame) -> SlotTable:
        readings = SlotTable.of_readings(self.table("readings", "observed_at"))
        readings.add(get_latest_readings(batch))
        return readings


class LateCorrections(ReadingsJob):
    """Maintain the latest version of each reading, with its record count and first ingestion time."""

    @staticmethod
    def _reduce(df: DataFrame) -> DataFrame:
        return get_latest_readings(
            df, first_ingested_at=F.min("first_ingested_at"), records=F.sum("records")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        readings = self.table("readings", "observed_at")
        if not is_batch_committed(readings, batch_id):
            annotated = batch.withColumns(
                {"first_ingested_at": F.col("ingested_at"), "records": F.lit(1)}
            )
            append_to(readings, self._reduce(annotated), self._reduce, batch=batch_id)

    def result(self) -> DataFrame:
        return read_reduced(self.table("readings", "observed_at"), self._reduce)


class CurrentConditions(StreamJob):
    """Maintain each city's latest reading for a live dashboard. A late-arriving older reading never replaces it.

    The state is only one row per city, so this job keeps it in Spark's state store.
    """

    output_mode = "update"

    @staticmethod
    def _newest(readings: DataFrame) -> DataFrame:
        return greatest_per_key(
            readings, ["city"], ["observed_at", *READING_PRECEDENCE]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._newest(extract_valid_readings(stream))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        append_to(self.table("board"), batch, self._newest)

    def result(self) -> DataFrame:
        return with_aqi_category(read_reduced(self.table("board"), self._newest))


class HourlyReadings(ReadingsJob):
    """Maintain hourly aggregates per city, excluding superseded records."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.slots("hours", "hour_start").follow(
            self.store_readings(batch), hourly_readings
        )

    def result(self) -> DataFrame:
        return self.slots("hours", "hour_start").read()


class SlidingPm25(ReadingsJob):
    """Maintain each city's 24-hour sliding PM2.5 mean at every full hour, computed from stored hourly sums.

    Windows are materialized up to ``horizon``, the end of the latest hour with a reading. The 23 later windows
    would change with every record, so they are computed at read time from the last day's hourly sums.
    """

    def __init__(self, spark: SparkSession, folder: str, period_s: int = DAY):
        super().__init__(spark, folder, period_s)
        self._hours, self._windows = self.slots("hours", "hour_start"), self.slots(
            "windows", "window_end"
        )

    @staticmethod
    def _shifted(slots: DataFrame, min_offset: int, max_offset: int) -> DataFrame:
        return slots.withColumn(
            "slot",
            F.explode(
                F.sequence(F.col("slot") + min_offset, F.col("slot") + max_offset)
            ),
        )

    def _hours_reaching_past(self, horizon: int) -> DataFrame:
        first_hour = horizon + 1 - WINDOW_HOURS
        recent_hours = self._hours.read(
            range(first_hour * HOUR // self.period_s, UNDATED)
        )
        return recent_hours.filter(time_bucket("hour_start", HOUR) >= first_hour)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.follow(self.store_readings(batch), hourly_pm25)
        prev_state = {
            "reflects": 0,
            "horizon": -UNDATED,
        } | self._windows.table.version().notes
        changes = self._hours.changes_since(prev_state["reflects"])
        horizon = changes.agg(
            F.greatest(F.max("slot") + 1, F.lit(prev_state["horizon"]))
        ).first()[0]
        end_slot = time_bucket("window_end", HOUR)
        if self._windows.table.exists():
            recent_hours = self._hours_reaching_past(prev_state["horizon"]).select(
                "city", time_bucket("hour_start", HOUR)
            )
            pending = self._shifted(
                recent_hours.toDF("city", "slot"), 1, WINDOW_HOURS
            ).filter(F.col("slot") > prev_state["horizon"])
            stale = (
                self._shifted(changes, 1, WINDOW_HOURS)
                .union(pending)
                .filter(F.col("slot") <= horizon)
                .distinct()
            )
            windows = sliding_pm25(
                self._hours.read_slots(self._shifted(stale, -WINDOW_HOURS, -1))
            )
            windows = (
                windows.withColumn("slot", end_slot)
                .join(stale, ["city", "slot"], "left_semi")
                .drop("slot")
            )
        else:
            windows = sliding_pm25(self._hours.read()).filter(end_slot <= horizon)
        self._windows.add(
            windows, reflects=self._hours.table.version().number, horizon=horizon
        )

    def result(self) -> DataFrame:
        stored_windows = self._windows.read()
        horizon = self._windows.table.version().notes["horizon"]
        open_windows = sliding_pm25(self._hours_reaching_past(horizon)).filter(
            time_bucket("window_end", HOUR) > horizon
        )
        return stored_windows.unionByName(open_windows).filter(F.col("readings") > 0)


class CountryMart(ReadingsJob):
    """Maintain the country air-quality mart, rolled up from stored totals per city.

    Each batch recomputes the totals of the affected hours, then of their days and months, and the mart
    aggregates the months. The city directory is joined last, so after a restart with an updated directory,
    the next batch applies it to all earlier readings too.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        directory: DataFrame,
        period_s: int = DAY,
    ):
        super().__init__(spark, folder, period_s)
        self.directory = directory

    @staticmethod
    def _hourly_totals(readings: DataFrame) -> DataFrame:
        staged = readings.withColumnsRenamed(models.STAGING_RENAMES)
        return models.aggregate_city_totals(
            staged, time_bucket("observed_at", HOUR).alias("slot")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = self.slots("hours", "latest_observed_at")
        totals.follow(self.store_readings(batch), self._hourly_totals)
        for name, slot_s in (("days", DAY), ("months", 30 * DAY)):
            source_totals = totals
            totals = self.slots(name, "latest_observed_at", slot_s)
            keys = [
                "city",
                "country",
                time_bucket("latest_observed_at", slot_s).alias("slot"),
            ]
            totals.follow(source_totals, partial(models.add_up_totals, keys=keys))
        mart = models.air_quality_by_country(
            models.with_city_attributes(totals.read(), self.directory)
        )
        self.table("mart").replace(mart)

    def result(self) -> DataFrame:
        return self.table("mart").read()
