"""Tests for the history backfill. All archive calls are synthetic."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from airshed.operators.history import Selection
from airshed.plans.backfill import backfill_history
from airshed.plans.dashboard import refresh_dashboard
from airshed.plans.landing import NothingFetched
from airshed.sources.csv_files import read_csv
from airshed.sources.history import StoredHistory
from tests.support import (
    Stopped,
    make_archive_call,
    assert_same_rows,
    at,
    read_part_files,
    get_physical_plan,
    responses,
    collect_sorted_rows,
    write_city_files,
)

LATE = "2025-06-01T23:00"
MIDNIGHT = "2025-06-02T00:00"
EARLY = "2025-06-02T01:00"

CALLS = [
    make_archive_call(
        "B",
        "first",
        "weather",
        time=[MIDNIGHT, LATE, LATE, "soon"],
        temperature_2m=[1, "n/a", "2.5", 3],
    ),
    make_archive_call(
        "B",
        "first",
        "air_quality",
        time=[EARLY, LATE, LATE],
        european_aqi=[90, 20.5, 70],
    ),
    make_archive_call("B", "second", "weather", time=[LATE], temperature_2m=[9]),
    make_archive_call("B", "second", "air_quality"),
    make_archive_call("A", "first", "weather", time=[LATE], temperature_2m=[4]),
    make_archive_call("A", "first", "air_quality", status=500),
    make_archive_call("A", "second", "weather", time=[EARLY], temperature_2m=[5]),
    make_archive_call("A", "second", "air_quality"),
]


@pytest.fixture
def run(spark, tmp_path):
    city_files = write_city_files(tmp_path)
    return lambda calls, **date_range: backfill_history(
        responses(spark, *calls), *city_files, str(tmp_path / "out"), **date_range
    )


def test_backfill_writes_sorted_parquet_with_csv_copy_and_reports(
    spark, scattered, run
):
    result = run(CALLS)
    assert collect_sorted_rows(
        result.history,
        "city",
        "observed_at",
        "temperature_2m",
        "european_aqi",
        "latitude",
        "timezone",
    ) == [
        ("A", at(EARLY), 5.0, None, 50.5, "Europe/Berlin"),
        ("B", at(LATE), 2.5, 20, 50.5, "UTC"),
        ("B", at(MIDNIGHT), 1.0, None, 50.5, "UTC"),
    ]
    parts = (
        pq.read_table(path).to_pylist()
        for path in sorted(read_part_files(Path(result.folder, "history")))
    )
    keys = [(row["city"], row["observed_at"]) for part in parts for row in part]
    assert keys == sorted(keys)
    assert_same_rows(
        read_csv(spark, f"{result.folder}/history_csv", result.history.schema),
        result.history,
    )

    assert (
        result.summary.row_count,
        result.summary.city_count,
        result.summary.key_nulls,
    ) == (3, 2, 0)
    assert collect_sorted_rows(result.rows_per_city) == [("A", 1), ("B", 2)]
    assert collect_sorted_rows(result.skipped_fetches) == [
        ("A", "first", 1, None, "failed")
    ]


def test_date_range_filters_history_and_empty_result_does_not_overwrite(run, tmp_path):
    assert collect_sorted_rows(
        run(CALLS, last_day=date(2025, 6, 1)).history, "observed_at"
    ) == [(at(LATE),)]
    assert run(CALLS, first_day=date(2025, 6, 2)).history.count() == 2
    files_before = read_part_files(tmp_path / "out")
    with pytest.raises(NothingFetched):
        run(CALLS, first_day=date(2025, 6, 3))
    assert read_part_files(tmp_path / "out") == files_before


def test_failed_run_preserves_previous_version(spark, run, tmp_path):
    previous_result = run(CALLS)
    with patch.object(
        StoredHistory, "write_copies", side_effect=Stopped
    ), pytest.raises(Stopped):
        run(CALLS, last_day=date(2025, 6, 1))
    stored_history = StoredHistory.current(spark, str(tmp_path / "out"))
    assert (
        stored_history.folder == previous_result.folder
        and stored_history.months_around().count() == 3
    )


def test_responses_are_parsed_once_for_history_and_report(spark, tmp_path):
    responses(spark, *CALLS).write.parquet(str(tmp_path / "calls"))
    responses_df = spark.read.parquet(str(tmp_path / "calls"))
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        backfill_history(
            responses_df, *write_city_files(tmp_path), str(tmp_path / "out")
        )
    assert (
        sum(
            "body#" in get_physical_plan(call.args[0]._df)
            for call in write_spy.call_args_list
        )
        == 1
    )


def test_single_month_refresh_prunes_partitions_and_returns_filter_domains(
    spark, run, tmp_path
):
    hourly_data = {
        "time": [LATE, "2025-07-31T23:00", "2025-08-01T00:00"],
        "temperature_2m": [4] * 3,
        "european_aqi": [7] * 3,
    }
    calls = [
        make_archive_call(city, "once", endpoint, **hourly_data)
        for city in "AB"
        for endpoint in ("weather", "air_quality")
    ]
    stored_history = StoredHistory(spark, run(calls).folder)
    # Corrupt the files the refresh should skip, so that reading any of them fails.
    for path in read_part_files(Path(stored_history.folder)):
        if path.parent.name not in ("outline", "month_start=2025-07-01"):
            path.write_bytes(b"not to be read")

    july = Selection(
        countries=["Aldrovia"], first_day=date(2025, 7, 2), last_day=date(2025, 7, 31)
    )
    history_df = stored_history.months_around(july.first_day, july.last_day)
    dashboard = refresh_dashboard(
        history_df, str(tmp_path / "panels"), july, outline=stored_history.outline()
    )
    assert collect_sorted_rows(dashboard.headline, "readings", "worst_city") == [
        (1, "A")
    ]
    assert dashboard.panels["hour_month_matrix"].columns[2:] == ["Jun", "Jul", "Aug"]
    assert collect_sorted_rows(dashboard.filter_domains) == [
        ("city", "A", 1),
        ("country", "Aldrovia", 1),
        ("country", "Brenmarch", 2),
        ("first_day", "2025-06-01", 1),
        ("last_day", "2025-08-01", 1),
    ]
