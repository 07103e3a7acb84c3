"""Streaming jobs that sessionize each city's records into intervals of unhealthy air or continuous polling.

Each batch appends the sessions of its own records and never rewrites existing ones, even for late data.
Adjacent sessions are merged when a period's folders are compacted, and across periods at read time.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.bands import is_unhealthy
from airshed.functions.times import (
    HOUR,
    MINUTE,
    parse_minute_timestamp,
    parse_second_timestamp,
    seconds_between,
    time_bucket,
)
from airshed.operators.incremental import append_to
from airshed.operators.timeline import (
    instants_to_spans,
    find_spells,
    merge_spans,
    with_next_timestamp,
)
from airshed.schemas import READING_KEY
from airshed.session import cached
from airshed.sources.versioned import VersionedTable
from airshed.streaming.job import StreamJob, is_batch_committed

ALERT_GAP_S = HOUR
POLL_INTERVAL_S = 5 * MINUTE
OUTAGE_AFTER_S = 3 * POLL_INTERVAL_S

_ALERTS = {
    "keys": ["city"],
    "max_gap_s": ALERT_GAP_S,
    "observations": F.sum,
    "peak_aqi": F.max,
}
_POLLING = {"keys": ["city"], "max_gap_s": OUTAGE_AFTER_S}

# Polls are shuffled as one row per city and time bucket of this size, which must divide a day evenly. A larger
# bucket makes every row wider, even in a batch that covers only a few minutes.
_STRETCH_S = 2 * HOUR


class UnhealthyAlerts(StreamJob):
    """Emit one alert per interval in which a city reports Poor or worse air quality at least once an hour.

    A late unhealthy reading can merge two alerts. A later correction never retracts an unhealthy reading.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        unhealthy = stream.filter(is_unhealthy("air_quality.european_aqi"))
        observed_at = parse_minute_timestamp("weather.time").alias("observed_at")
        return unhealthy.select(
            "city", observed_at, "air_quality.european_aqi"
        ).dropna()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        alerts = self.table("alerts", "ended_at")
        seen_keys = self.table("counted", "observed_at")
        with cached(
            batch.groupBy(*READING_KEY).agg(F.max("european_aqi").alias("peak_aqi"))
        ) as unhealthy:
            if not is_batch_committed(alerts, batch_id):
                sessions = find_spells(
                    instants_to_spans(self._count_new(unhealthy, seen_keys)), **_ALERTS
                )
                append_to(
                    alerts, sessions, partial(merge_spans, **_ALERTS), batch=batch_id
                )
            append_to(
                seen_keys, unhealthy.select(*READING_KEY), lambda df: df.distinct()
            )

    @staticmethod
    def _count_new(unhealthy: DataFrame, seen_keys: VersionedTable) -> DataFrame:
        """Set ``observations`` to 1 for new readings and 0 for those already counted, which can still raise the peak."""
        if not seen_keys.exists():
            return unhealthy.withColumn("observations", F.lit(1))
        already_counted = seen_keys.read(seen_keys.parts_of(unhealthy)).withColumn(
            "observations", F.lit(0)
        )
        return unhealthy.join(already_counted, list(READING_KEY), "left").fillna(
            {"observations": 1}
        )

    def result(self) -> DataFrame:
        return merge_spans(self.table("alerts", "ended_at").read(), **_ALERTS)


class PollOutages(StreamJob):
    """Detect gaps of more than three poll intervals between consecutive polls of a city.

    The state holds continuous polling sessions rather than individual polls. A late record splits or removes
    the outage that it falls in.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "city", parse_second_timestamp("ingested_at").alias("polled_at")
        ).dropna()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        sessions = find_spells(self._unbroken_spans(batch), **_POLLING)
        append_to(
            self.table("polling", "ended_at"),
            sessions,
            partial(merge_spans, **_POLLING),
        )

    @staticmethod
    def _unbroken_spans(polls: DataFrame) -> DataFrame:
        """Return the spans of outage-free polling for each city and time bucket."""
        # No outage fits inside a slot of this length, so only its first and last poll matter.
        epoch_s = F.unix_seconds("polled_at")
        slotted = polls.withColumn(
            "slot", F.floor(F.pmod(epoch_s, F.lit(_STRETCH_S)) / OUTAGE_AFTER_S)
        )
        times_by_slot = [
            F.when(F.col("slot") == i, epoch_s)
            for i in range(math.ceil(_STRETCH_S / OUTAGE_AFTER_S))
        ]
        buckets = slotted.groupBy("city", time_bucket("polled_at", _STRETCH_S)).agg(
            F.array_compact(F.array(*map(F.min, times_by_slot))).alias("firsts"),
            F.array_compact(F.array(*map(F.max, times_by_slot))).alias("lasts"),
        )

        def is_span_boundary(earlier: Column, later: Column) -> Column:
            return F.coalesce(later - earlier > OUTAGE_AFTER_S, F.lit(True))

        # A span starts or ends where the gap to the adjacent poll is an outage, or the bucket has no adjacent poll.
        starts = F.filter(
            "firsts", lambda first, i: is_span_boundary(F.get("lasts", i - 1), first)
        )
        ends = F.filter(
            "lasts", lambda last, i: is_span_boundary(last, F.get("firsts", i + 1))
        )
        spans = buckets.select(
            "city", F.inline(F.arrays_zip(starts, ends)).alias("started_at", "ended_at")
        )
        return spans.withColumns(
            {name: F.timestamp_seconds(name) for name in ("started_at", "ended_at")}
        )

    def result(self) -> DataFrame:
        sessions = merge_spans(self.table("polling", "ended_at").read(), **_POLLING)
        outages = with_next_timestamp(sessions, "started_at", "resumed_at").filter(
            F.col("resumed_at").isNotNull()
        )
        return outages.select(
            "city",
            F.col("ended_at").alias("last_seen_at"),
            "resumed_at",
            seconds_between("ended_at", "resumed_at").alias("silent_s"),
        )
