"""The streaming jobs under late files, restarts and stops in the middle of a batch."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import accumulate, batched, count, pairwise, repeat
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airshed import schemas
from airshed.functions.times import HOUR
from airshed.operators import incremental
from airshed.queries.catalog import sql_of
from airshed.sources.tables import TABLE_SCHEMAS, read_table, stream_table, table_path
from airshed.streaming import spells
from airshed.streaming.closing import ClosedHours
from airshed.streaming.counters import QualityCounters
from airshed.streaming.job import StreamJob
from airshed.streaming.pairing import EndpointPairs
from airshed.streaming.readings import (
    CountryMart,
    CurrentConditions,
    HourlyReadings,
    LateCorrections,
    SlidingPm25,
)
from airshed.streaming.spells import PollOutages, UnhealthyAlerts
from tests.support import (
    Stopped,
    create_arrow_table,
    assert_matches_sql,
    at,
    create_df,
    make_landing_record,
    collect_sorted_rows,
    rows_written,
    stopped_before_switching,
)


class StreamHarness:
    """A table that grows file by file, and one job over it that restarts for every delivery."""

    def __init__(self, job: StreamJob, data_dir: Path, table: str = "landing_records"):
        self.job = job
        self.data_dir = str(data_dir)
        self.table = table
        self.numbers = count()
        Path(table_path(self.data_dir, table)).mkdir()

    def deliver(self, *rows: dict):
        if rows:
            path = (
                f"{table_path(self.data_dir, self.table)}/{next(self.numbers)}.parquet"
            )
            pq.write_table(create_arrow_table(rows, TABLE_SCHEMAS[self.table]), path)
        return self.job.catch_up(
            stream_table(self.job.spark, self.data_dir, self.table)
        )

    def deliver_and_stop_before_the_checkpoint(self, *rows: dict) -> None:
        """The batch is stored in full, but Spark does not learn of it and will replay it."""
        apply = self.job.apply

        def apply_and_stop(batch, batch_id):
            apply(batch, batch_id)
            raise Stopped

        with patch.object(self.job, "apply", apply_and_stop), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            self.deliver(*rows)


@pytest.mark.parametrize(
    ("query", "kind", "last_table", "period_hours"),
    [
        ("stream_late_corrections", LateCorrections, "readings", 24),
        ("stream_current_conditions", CurrentConditions, "board", 24),
        ("stream_hourly_readings", HourlyReadings, "hours", 24),
        ("stream_sliding_pm25", SlidingPm25, "windows", 7),
        ("stream_country_mart", CountryMart, "days", 24),
        ("stream_unhealthy_alerts", UnhealthyAlerts, "counted", 24),
        ("stream_poll_outages", PollOutages, "polling", 24),
        ("stream_quality_counters", QualityCounters, "counters", 24),
        ("stream_pair_endpoints", EndpointPairs, "polls", 24),
    ],
)
def test_any_arrival_order_with_stops_gives_the_batch_result(
    spark, awkward_dir, tmp_path, monkeypatch, query, kind, last_table, period_hours
):
    monkeypatch.setattr(incremental, "MAX_APPENDS", 3)
    table = "poll_responses" if kind is EndpointPairs else "landing_records"
    directory = (
        [read_table(spark, awkward_dir, "city_directory")]
        if kind in (CountryMart, QualityCounters)
        else []
    )
    feed = StreamHarness(
        kind(spark, str(tmp_path / "job"), *directory, period_s=period_hours * HOUR),
        tmp_path,
        table,
    )

    # The last delivery is about one early day only, so most stored periods are not touched by it.
    draw, deliveries = random.Random(0), [[], [], []]
    for row in pq.read_table(table_path(awkward_dir, table)).to_pylist():
        early = (row["ingested_at"] or "").startswith("2026-05-31")
        deliveries[draw.randrange(3 if early else 2)].append(row)

    feed.deliver_and_stop_before_the_checkpoint(*deliveries[0])
    feed.deliver()
    with stopped_before_switching(last_table):
        feed.deliver(*deliveries[1])
    assert_matches_sql(feed.deliver(*deliveries[2]), sql_of(query), awkward_dir)


def record(minute: int, polled: int | None = None, city: str = "A", **values) -> dict:
    """A made-up record, observed and polled that many minutes after the start of 1970."""
    observed_at = timestamp_at_minute(minute)
    ingested_at = timestamp_at_minute(minute if polled is None else polled)
    return make_landing_record(
        city,
        f"{observed_at:%Y-%m-%dT%H:%M}",
        f"{ingested_at:%Y-%m-%dT%H:%M:%SZ}",
        **values,
    )


def timestamp_at_minute(minute: int):
    return at("1970-01-01") + timedelta(minutes=minute)


def test_a_job_may_start_before_any_file_and_idles_without_writing(spark, tmp_path):
    feed = StreamHarness(LateCorrections(spark, str(tmp_path / "job")), tmp_path)
    assert feed.deliver().isEmpty()
    assert collect_sorted_rows(feed.deliver(record(0), record(0)), "records") == [(2,)]
    version = feed.job.table("readings").version()
    assert (
        collect_sorted_rows(feed.deliver(), "records") == [(2,)]
        and feed.job.table("readings").version() == version
    )


def test_a_lost_checkpoint_is_an_error_and_not_a_skipped_batch(spark, tmp_path):
    job = LateCorrections(spark, str(tmp_path))
    batch = job.prepare(create_df(spark, [record(0)], schemas.LANDING_RECORD))
    job.apply(batch, 5)
    with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
        job.apply(batch, 0)


def test_a_late_hit_joins_alerts_across_midnight(spark, tmp_path):
    feed = StreamHarness(UnhealthyAlerts(spark, str(tmp_path / "job")), tmp_path)
    assert (
        feed.deliver(
            record(1400, european_aqi=61), record(1520, european_aqi=70)
        ).count()
        == 2
    )
    alerts = feed.deliver(
        record(1460, european_aqi=65),
        record(1520, european_aqi=90),
        record(1530, european_aqi=60),
    )
    assert collect_sorted_rows(alerts) == [
        ("A", timestamp_at_minute(1400), timestamp_at_minute(1520), 3, 90)
    ]


def test_late_polls_split_and_remove_outages_and_leave_older_ones_unwritten(
    spark, tmp_path
):
    feed = StreamHarness(PollOutages(spark, str(tmp_path / "job")), tmp_path)
    assert collect_sorted_rows(
        feed.deliver(*map(record, [0, 20, 5000, 5030])), "silent_s"
    ) == [(1200,), (1800,), (298800,)]
    first_day = feed.job.table("polling").version().folders[0]
    outages = feed.deliver(record(3000), record(5015))
    assert collect_sorted_rows(outages, "last_seen_at", "silent_s") == [
        (timestamp_at_minute(0), 1200),
        (timestamp_at_minute(20), 178800),
        (timestamp_at_minute(3000), 120000),
    ]
    assert feed.job.table("polling").version().folders[0] == first_day


def test_steady_polling_is_merged_into_few_spans_before_it_is_shuffled_again(
    spark, tmp_path
):
    job = PollOutages(spark, str(tmp_path))
    with patch.object(spells, "find_spells", wraps=spells.find_spells) as stitching:
        job.apply(
            job.prepare(
                create_df(spark, map(record, range(0, 1440, 5)), schemas.LANDING_RECORD)
            ),
            0,
        )
    assert stitching.call_args.args[0].count() <= 12
    assert collect_sorted_rows(job.table("polling").read()) == [
        ("A", timestamp_at_minute(0), timestamp_at_minute(1435))
    ]


def test_outages_are_exact_to_the_second_among_repeated_and_unusable_records(
    spark, tmp_path
):
    draw = random.Random(0)
    feed = StreamHarness(PollOutages(spark, str(tmp_path / "job")), tmp_path)
    # Made-up faulty records: one without a city, and others with no time, an impossible one or another format.
    faults = [
        (None, "1970-01-01T00:00:00Z"),
        ("A", None),
        ("A", "1970-02-30T00:00:00Z"),
        ("A", "1970-01-01 00:00"),
    ]
    assert feed.deliver(
        *(make_landing_record(city, None, time) for city, time in faults)
    ).isEmpty()

    records, wanted = [], []
    for city in ("A", "a", ""):
        steps = draw.choices([0, 1, 300, 899, 900, 901, 1799, 1800, 7199, 7200], k=300)
        polls = [at("1969-12-30", seconds=second) for second in accumulate(steps)]
        records += [
            make_landing_record(city, None, f"{poll:%Y-%m-%dT%H:%M:%SZ}")
            for poll in polls
        ]
        silences = [
            (city, one, other, int((other - one).total_seconds()))
            for one, other in pairwise(polls)
        ]
        wanted += [silence for silence in silences if silence[-1] > 900]
    draw.shuffle(records)
    feed.deliver(*records[:600])
    assert collect_sorted_rows(feed.deliver(*records[500:])) == collect_sorted_rows(
        wanted
    )


def test_a_correction_takes_back_windows_of_the_next_day(spark, tmp_path):
    feed = StreamHarness(SlidingPm25(spark, str(tmp_path / "job")), tmp_path)
    assert (
        feed.deliver(record(1430, pm2_5=40.0), record(1445, pm2_5=10.0)).count() == 25
    )
    windows = feed.deliver(record(1430, polled=2000, pm2_5=None))
    assert (
        collect_sorted_rows(windows, "readings", "avg_pm2_5", "exceeds")
        == [(1, 10.0, False)] * 24
    )


def test_a_corrected_country_leaves_the_mart(spark, tmp_path):
    directory = create_df(
        spark,
        [{"city": "A", "country": "XA", "country_name": "Aldrovia"}],
        schemas.CITY_FACTS,
    )
    feed = StreamHarness(CountryMart(spark, str(tmp_path / "job"), directory), tmp_path)
    assert collect_sorted_rows(
        feed.deliver(record(0, country="xa")), "country", "country_name"
    ) == [("xa", None)]
    assert collect_sorted_rows(
        feed.deliver(record(0, polled=5)), "country", "country_name"
    ) == [("XA", "Aldrovia")]


def test_hours_close_once_and_later_records_are_diverted(spark, tmp_path):
    job = ClosedHours(spark, str(tmp_path / "job"), allowance_s=HOUR)
    feed = StreamHarness(job, tmp_path)
    ahead_of_its_poll = record(9000, polled=20)
    assert feed.deliver(record(0), record(15), ahead_of_its_poll).isEmpty()

    correction = record(0, polled=120, temperature_2m=20.0)
    too_slow = record(30, polled=121)
    with stopped_before_switching("late"):
        feed.deliver(correction, too_slow, record(121))
    first_hour = (timestamp_at_minute(0), 2, 15.0)
    for before_and_after_replay in (job.result(), feed.deliver(record(121))):
        assert collect_sorted_rows(
            before_and_after_replay, "hour_start", "readings", "avg_temperature_2m"
        ) == [first_hour]

    held_up_on_the_way = record(45)
    feed.deliver_and_stop_before_the_checkpoint(held_up_on_the_way, record(600))
    closed = collect_sorted_rows(
        feed.deliver(), "hour_start", "readings", "avg_temperature_2m"
    )
    assert closed == [first_hour, (timestamp_at_minute(120), 1, 10.0)]
    assert collect_sorted_rows(job.late_records(), "observed_at") == [
        (timestamp_at_minute(30),),
        (timestamp_at_minute(45),),
        (timestamp_at_minute(9000),),
    ]
    assert collect_sorted_rows(job.open_readings(), "observed_at") == [
        (timestamp_at_minute(600),)
    ]


def test_a_backlog_closes_the_same_hours_in_one_batch_or_four(
    spark, sample_dir, tmp_path
):
    records = read_table(spark, sample_dir, "landing_records")
    records.repartition(4).write.parquet(table_path(str(tmp_path), "landing_records"))
    file_by_file = stream_table(
        spark, str(tmp_path), "landing_records", maxFilesPerTrigger=1
    )
    job = ClosedHours(spark, str(tmp_path / "job"))
    assert_matches_sql(
        job.catch_up(file_by_file), sql_of("stream_closed_hours"), sample_dir
    )
    assert job.table("open").version().notes["batch"] == 3


def test_a_misdated_record_moves_no_clock_and_leaves_the_open_state(spark, tmp_path):
    job = ClosedHours(spark, str(tmp_path / "job"))
    decades_ahead = 92 * 365 * 1440
    feed = StreamHarness(job, tmp_path)
    feed.deliver(
        record(0),
        record(decades_ahead),
        *(record(decades_ahead + step, city="Adrift") for step in (0, 15)),
    )
    closed = feed.deliver(
        *(record(minute, city=city) for city in "AB" for minute in (30, 150))
    )
    assert collect_sorted_rows(closed, "city", "hour_start", "readings") == [
        ("A", timestamp_at_minute(0), 2),
        ("B", timestamp_at_minute(0), 1),
    ]
    assert collect_sorted_rows(job.late_records(), "city", "observed_at") == [
        ("A", timestamp_at_minute(decades_ahead))
    ]
    assert (
        collect_sorted_rows(
            job.open_readings().filter("city != 'Adrift'"), "observed_at"
        )
        == [(timestamp_at_minute(150),)] * 2
    )


def test_a_silent_city_is_closed_once_by_the_clock_that_most_cities_share(
    spark, tmp_path
):
    job = ClosedHours(spark, str(tmp_path / "job"))
    days_later = 2 * 1440
    decades_ahead = 92 * 365 * 1440
    feed = StreamHarness(job, tmp_path)

    def polls(start: int, *cities: str) -> list[dict]:
        return [record(start + step, city=city) for city in cities for step in (0, 15)]

    misdated = [*polls(decades_ahead, "Adrift"), record(decades_ahead, city="Lone")]
    assert feed.deliver(*polls(0, "A", "Silent"), *misdated).isEmpty()
    first_hours = [
        ("A", timestamp_at_minute(0), 2),
        ("Silent", timestamp_at_minute(0), 2),
    ]
    for records in (polls(days_later, "A", "B"), [record(30, city="Silent")]):
        assert (
            collect_sorted_rows(
                feed.deliver(*records), "city", "hour_start", "readings"
            )
            == first_hours
        )
    diverted = collect_sorted_rows(job.late_records(), "city", "observed_at")
    assert diverted == [
        ("Lone", timestamp_at_minute(decades_ahead)),
        ("Silent", timestamp_at_minute(30)),
    ]
    assert set(collect_sorted_rows(job.open_readings(), "city")) == {
        ("A",),
        ("Adrift",),
        ("B",),
    }


APPEND_JOBS = [
    LateCorrections,
    EndpointPairs,
    HourlyReadings,
    SlidingPm25,
    CountryMart,
    UnhealthyAlerts,
    PollOutages,
]


def count_rows_after_each_batch(
    spark, kind: type, folder: Path, batches: list[list[int]]
) -> list[int]:
    """The rows that a job has written after each batch. A batch is the minutes of its made-up polls."""
    job = kind(
        spark,
        str(folder),
        *[create_df(spark, [], schemas.CITY_FACTS)] * (kind is CountryMart),
    )
    written = []
    for number, minutes in enumerate(batches):
        rows = [
            record(minute, pm2_5=9.0, european_aqi=70) | {"endpoint": "weather"}
            for minute in minutes
        ]
        schema = schemas.RESPONSE if kind is EndpointPairs else schemas.LANDING_RECORD
        job.apply(job.prepare(create_df(spark, rows, schema)), number)
        written.append(rows_written(folder))
    return written


def test_a_batch_writes_no_more_for_the_rows_that_its_day_holds_already(
    spark, tmp_path
):
    def cost(kind: type, first_minute: int) -> int:
        batches = [range(first_minute, 1351, 90), [1200, 1410]]
        before, after = count_rows_after_each_batch(
            spark, kind, tmp_path / f"{kind.__name__}-{first_minute}", batches
        )
        return after - before

    with ThreadPoolExecutor(7) as pool:
        full_day, nearly_empty_day = (
            list(pool.map(cost, APPEND_JOBS, repeat(first))) for first in (0, 1350)
        )
    assert full_day == nearly_empty_day == [2, 2, 4, 8, 7, 4, 2]


def test_a_day_is_written_at_most_twice_in_12_batches_or_in_48(spark, tmp_path):
    # One day of polls in order of arrival; every twentieth comes three hours late.
    arrivals = sorted(
        range(0, 1440, 5), key=lambda minute: minute + 180 * (minute % 100 == 0)
    )

    def total(n_batches: int) -> int:
        batches = list(batched(arrivals, len(arrivals) // n_batches))
        return count_rows_after_each_batch(
            spark, LateCorrections, tmp_path / str(n_batches), batches
        )[-1]

    with ThreadPoolExecutor(2) as pool:
        in_few, in_many = pool.map(total, (12, 48))
    assert len(arrivals) <= in_few <= in_many <= 2 * len(arrivals)
