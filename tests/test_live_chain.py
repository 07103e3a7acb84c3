"""Tests for the live pipeline, per step and end to end. All API calls and readings are synthetic."""

import uuid
from dataclasses import replace
from unittest.mock import DEFAULT, patch

import pytest
from pyspark.sql import functions as F

from airshed import schemas
from airshed.plans import live_run
from airshed.plans import warehouse as steps
from airshed.plans.landing import (
    LandingResult,
    NothingFetched,
    land_polls,
    quarantine_lines,
)
from airshed.sources.city_files import read_city_config
from airshed.sources.files import AlreadyRunning, Folder
from airshed.sources.landing import (
    read_landing,
    restore_landing,
    stream_landing,
    write_landing,
)
from airshed.sources.processed import append_processed, read_processed
from airshed.sources.tables import read_table
from airshed.sources.warehouse import Warehouse
from airshed.streaming.cleaning import LandingCleaner
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    read_part_files,
    create_df,
    make_landing_record,
    make_poll_calls,
    responses,
    collect_sorted_rows,
    write_city_files,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "it's a warehouse")
    )


class TestLanding:
    @pytest.fixture
    def land(self, spark, tmp_path):
        config = read_city_config(spark, write_city_files(tmp_path)[0])
        output_dirs = (str(tmp_path / "landing"), str(tmp_path / "skipped"))
        return lambda *calls: land_polls(responses(spark, *calls), config, *output_dirs)

    def test_failed_city_is_reported_without_affecting_others(
        self, spark, land, tmp_path
    ):
        assert land(
            *make_poll_calls("A", 0, 26),
            *make_poll_calls("B", 0, 30, None),
            *make_poll_calls("Z", 0, 40),
        ) == LandingResult(records=1, skipped=2)
        landed_df = read_landing(spark, str(tmp_path / "landing"))
        assert collect_sorted_rows(
            landed_df, "city", "country", "air_quality.european_aqi"
        ) == [("A", "XA", 26)]
        skipped_df = spark.read.parquet(str(tmp_path / "skipped"))
        assert collect_sorted_rows(skipped_df, "city", "skip_reason") == [
            ("B", "air_quality_failed"),
            ("Z", "unknown_city"),
        ]

    def test_existing_files_are_not_modified(self, land, tmp_path):
        land(*make_poll_calls("A", 0, 26))
        files_before = read_part_files(tmp_path / "landing")
        land(*make_poll_calls("A", 5, 27))
        assert read_part_files(tmp_path / "landing").items() > files_before.items()

    def test_no_usable_responses_raises_and_writes_nothing(self, land, tmp_path):
        with pytest.raises(NothingFetched):
            land(
                *make_poll_calls("A", 0, 26),
                *make_poll_calls("A", 0, 26, air_status=503),
            )
        assert (
            not (tmp_path / "landing").exists() and not (tmp_path / "skipped").exists()
        )


class TestCleaning:
    @pytest.fixture
    def clean(self, spark, tmp_path):
        def land_and_clean(*records: dict) -> LandingCleaner:
            if records:
                write_landing(
                    create_df(spark, records, schemas.LANDING_RECORD),
                    str(tmp_path / "landing"),
                )
            cleaner = LandingCleaner(
                spark, str(tmp_path / "cleaner"), str(tmp_path / "processed")
            )
            cleaner.catch_up(stream_landing(spark, str(tmp_path / "landing")))
            return cleaner

        return land_and_clean

    def test_processes_only_new_files_and_keeps_latest_ingestion(
        self, spark, clean, tmp_path
    ):
        def make_version(ingested_at: str, temperature: float) -> dict:
            return make_landing_record(
                "A", "2026-06-01T10:00", ingested_at, temperature_2m=temperature
            )

        first_run = clean(
            make_version("2026-06-01T10:01:00Z", 1.0),
            make_version("2026-06-09T10:00:00Z", 2.0),
        )
        second_run = clean(make_version("2026-06-01T10:06:00Z", 3.0))
        files_before = read_part_files(tmp_path / "processed")
        third_run = clean()
        assert (
            first_run.rows_written,
            second_run.rows_written,
            third_run.rows_written,
        ) == ({0: 1}, {1: 1}, {})
        assert read_part_files(tmp_path / "processed") == files_before
        assert collect_sorted_rows(
            read_processed(spark, str(tmp_path / "processed")), "temperature_2m"
        ) == [(2.0,), (3.0,)]
        assert collect_sorted_rows(
            third_run.result(), "temperature_2m", "aqi_category"
        ) == [(2.0, "Unknown")]

    def test_writes_nothing_without_files_or_valid_rows(self, clean, tmp_path):
        assert clean().result().isEmpty()
        assert clean(make_landing_record("A", "soon", None)).rows_written == {0: 0}
        assert not (tmp_path / "processed").exists()

    def test_every_line_is_either_cleaned_or_quarantined_unchanged(
        self, spark, awkward_dir, tmp_path
    ):
        lines_df = read_table(spark, awkward_dir, "landing_lines")
        restore_landing(lines_df, str(tmp_path / "landing"))
        cleaner = LandingCleaner(
            spark, str(tmp_path / "cleaner"), str(tmp_path / "processed")
        )
        valid_df = cleaner.prepare(read_landing(spark, str(tmp_path / "landing")))
        rejected_df = quarantine_lines(lines_df, str(tmp_path / "quarantine"))
        assert valid_df.count() + rejected_df.count() == lines_df.count()
        assert rejected_df.drop("reason").exceptAll(lines_df).isEmpty()


READING = {
    "city": "A",
    "country": "XA",
    "observed_at": at("2026-06-01"),
    "temperature_2m": 1.0,
    "aqi_category": "Good",
}
CITY = {"city": "A", "country": "XA", "country_name": "Aldrovia"}


def test_raw_load_overwrites_table_unless_source_is_empty(spark, warehouse, tmp_path):
    old_df, new_df = (
        create_df(spark, rows, schemas.READING)
        for rows in ([READING | {"city": "Old"}], [READING, READING])
    )
    append_processed(old_df, str(tmp_path / "old"))
    append_processed(new_df, str(tmp_path / "new"))
    (tmp_path / "empty").mkdir()
    row_counts = [
        steps.load_raw(warehouse, str(tmp_path / name))
        for name in ("old", "new", "new", "empty", "missing")
    ]
    assert row_counts == [1, 2, 2, 0, 0]
    assert_same_rows(warehouse.table(steps.RAW), new_df)


def with_fresh_catalog(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory with no tables or views registered, simulating a new process."""
    return Warehouse(
        warehouse.spark.newSession(), f"test_{uuid.uuid4().hex}", warehouse.folder
    )


def test_empty_load_in_new_process_preserves_existing_table(spark, warehouse, tmp_path):
    warehouse.replace_table(steps.RAW, create_df(spark, [READING], schemas.READING))
    reopened = with_fresh_catalog(warehouse)
    assert steps.load_raw(reopened, str(tmp_path / "missing")) == 0
    assert collect_sorted_rows(reopened.table(steps.RAW), "city") == [("A",)]


def test_relations_remain_queryable_in_new_process_after_failed_overwrites(
    spark, warehouse
):
    raw_df = warehouse.replace_table(
        steps.RAW, create_df(spark, [READING], schemas.READING)
    )
    steps.load_cities(warehouse, create_df(spark, [CITY], schemas.CITY_FACTS))
    relations = steps.materialize_models(
        warehouse, raw_df, warehouse.table(steps.CITIES)
    ) | {steps.RAW: raw_df}
    rows_before = {name: collect_sorted_rows(df) for name, df in relations.items()}
    for name in (steps.RAW, steps.FACT, steps.CITY_MART, steps.COUNTRY_MART):
        with pytest.raises(Exception, match="lost"):
            warehouse.replace_table(
                name,
                relations[name].withColumn(
                    "country", F.raise_error("lost").cast("string")
                ),
            )

    reopened = with_fresh_catalog(warehouse)
    assert steps.register_relations(reopened).keys() == rows_before.keys()
    for name, rows in rows_before.items():
        separator = "_" if name.startswith("stg_") else "."
        assert (
            rows
            and collect_sorted_rows(
                reopened.spark.sql(
                    f"SELECT * FROM {reopened.namespace}{separator}{name}"
                )
            )
            == rows
        )


@pytest.mark.parametrize(
    ("reading", "more_cities", "failures"),
    [
        ({"aqi_category": "good"}, [], {"stg_weather.aqi_category accepted_values"}),
        ({"city": "Z", "country": "XZ"}, [], {"stg_weather.city relationships"}),
        ({"country": None}, [], {"agg_air_quality_by_country.country not_null"}),
        (
            {},
            [CITY],
            {
                "cities.city unique",
                "stg_cities.city unique",
                "fct_weather_readings.reading_id unique",
            },
        ),
    ],
)
def test_invalid_data_fails_only_expected_checks(spark, reading, more_cities, failures):
    raw_df = create_df(spark, [READING | reading], schemas.READING)
    with pytest.raises(steps.ChecksFailedError) as exc_info:
        steps.check_models(
            steps.build_models(
                raw_df, create_df(spark, [CITY, *more_cities], schemas.CITY_FACTS)
            )
        )
    report = exc_info.value.report.collect()
    assert len(report) == 17
    assert {
        f"{row.relation}.{row.column_name} {row.check_name}"
        for row in report
        if not row.passed
    } == failures


class TestLiveRun:
    FIRST, SECOND = [*make_poll_calls("A", 0, 20), *make_poll_calls("B", 0, 70)], [
        *make_poll_calls("A", 5, 30),
        *make_poll_calls("A", 15, 41),
    ]
    MART = [("XA", "Aldrovia", 2, 35.5, 2), ("XB", "Brenmarch", 1, 70.0, 1)]

    @pytest.fixture
    def chain(self, warehouse, tmp_path) -> live_run.LiveRun:
        return live_run.LiveRun(
            str(tmp_path / "home"),
            warehouse,
            *write_city_files(tmp_path),
            retry_delay_s=0,
        )

    @staticmethod
    def mart(result: live_run.LiveResult) -> list[tuple]:
        columns = (
            "country",
            "country_name",
            "reading_count",
            "avg_european_aqi",
            "position",
        )
        return collect_sorted_rows(result.relations[steps.COUNTRY_MART], *columns)

    def test_polls_can_be_split_across_runs_and_replayed(self, spark, chain):
        assert chain.run(responses(spark, *self.SECOND)).passed
        result = chain.run(responses(spark, *self.FIRST, *self.SECOND))
        assert (
            result.passed
            and result.report.count() == 17
            and self.mart(result) == self.MART
        )
        assert (
            chain.warehouse.view(steps.STAGED_WEATHER).count()
            == chain.warehouse.table(steps.FACT).count()
            == 3
        )
        assert collect_sorted_rows(
            chain.warehouse.table(steps.CITY_MART), "city", "reading_count"
        ) == [("A", 2), ("B", 1)]

    def test_failed_step_is_retried_once_and_next_run_recovers_without_data_loss(
        self, spark, chain
    ):
        with patch.object(
            live_run, "load_raw", side_effect=Stopped
        ) as mock_load_raw, pytest.raises(Stopped):
            chain.run(responses(spark, *self.FIRST))
        assert mock_load_raw.call_count == 2 and not chain.warehouse.has_table(
            steps.CITIES
        )

        with patch.object(
            live_run, "load_raw", wraps=steps.load_raw, side_effect=[Stopped, DEFAULT]
        ):
            assert self.mart(chain.run(responses(spark, *self.SECOND))) == self.MART

    def test_failed_checks_mark_run_as_failed_but_keep_mart(
        self, spark, chain, tmp_path
    ):
        (tmp_path / "short.csv").write_text(
            ",".join(schemas.CITY_FACTS.names) + "\nA,XA,Aldrovia,50,10,1000,UTC\n"
        )
        result = replace(chain, directory=str(tmp_path / "short.csv")).run(
            responses(spark, *self.FIRST)
        )
        assert not result.passed
        assert self.mart(result) == [
            ("XA", "Aldrovia", 1, 20.0, 2),
            ("XB", None, 1, 70.0, 1),
        ]

        fixed_pipeline = replace(
            chain, warehouse=with_fresh_catalog(chain.warehouse), city_list=None
        )
        assert not fixed_pipeline.run(steps=["check"]).passed
        assert (
            fixed_pipeline.run(steps=["load-directory"])
            is fixed_pipeline.run(steps=["build-models"])
            is None
        )
        assert fixed_pipeline.run(steps=["check"]).passed

    def test_empty_country_name_is_grouped_separately_from_null(self, spark, chain):
        directory_rows = [
            {"city": "B", "country": "XB", "country_name": name} for name in ("", None)
        ]
        result = replace(
            chain, directory=create_df(spark, directory_rows, schemas.CITY_FACTS)
        ).run(responses(spark, *self.FIRST))
        assert {row[:2] for row in self.mart(result)} == {
            ("XA", None),
            ("XB", ""),
            ("XB", None),
        }

    def test_lock_prevents_concurrent_runs(self, spark, chain, tmp_path):
        with Folder(spark, f"{chain.home}/lock").lock(chain.lease_s), pytest.raises(
            AlreadyRunning
        ):
            chain.run(responses(spark, *self.FIRST))
        assert not (tmp_path / "home" / "landing").exists()
