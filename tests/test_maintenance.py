"""Tests that merges, compaction and publishing are crash-safe, idempotent and incremental."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.times import DAY
from airshed.operators import incremental
from airshed.operators.models import stage_weather
from airshed.plans import maintenance
from airshed.plans.publishing import publish_validated
from airshed.queries.catalog import sql_of
from airshed.sources.processed import append_processed, read_processed
from airshed.sources.tables import read_table, table_path
from airshed.sources.versioned import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    make_landing_record,
    collect_sorted_rows,
    rows_written,
    run_sql,
    stopped_before_switching,
)


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.mark.parametrize(
    ("kind", "stored", "fresh", "query"),
    [
        (
            maintenance.CurrentReadings,
            "processed_readings",
            ["landing_records"],
            "upsert_landing",
        ),
        (
            maintenance.HistoryMeasures,
            "hourly_history",
            ["archive_responses", "city_config"],
            "merge_backfill",
        ),
    ],
)
def test_merge_is_atomic_and_idempotent(
    spark, table, awkward_dir, tmp_path, kind, stored, fresh, query
):
    target = kind(spark, str(tmp_path / "target"))
    inputs = list(map(table, fresh))
    target.start_from(table(stored))
    rows_before = collect_sorted_rows(target.table.read())
    with stopped_before_switching("target"):
        target.merge(*inputs)
    assert collect_sorted_rows(target.table.read()) == rows_before

    merged_df = target.merge(*inputs)
    assert_matches_sql(merged_df, sql_of(query), awkward_dir)
    assert_same_rows(
        target.merge(*inputs), merged_df.withColumn("action", F.lit("kept"))
    )


@pytest.mark.parametrize("buckets", [1, 8])
def test_actions_reflect_only_latest_merge(spark, tmp_path, buckets):
    def merge(ingestion_day: int, *keys: tuple[str, int]):
        records = (
            make_landing_record(
                city, f"2026-06-0{day}T10:00", f"2026-06-0{ingestion_day}T11:00:00Z"
            )
            for city, day in keys
        )
        return current_readings.merge(create_df(spark, records, schemas.LANDING_RECORD))

    current_readings = maintenance.CurrentReadings(spark, str(tmp_path))
    current_readings.start_from(create_df(spark, [], schemas.READING), buckets)
    merge(2, ("A", 1), ("B", 1), ("C", 1), ("D", 2))
    actions = dict(collect_sorted_rows(merge(3, ("A", 1), ("E", 1)), "city", "action"))
    assert actions == {
        "A": "updated",
        "B": "kept",
        "C": "kept",
        "D": "kept",
        "E": "inserted",
    }


def test_single_city_history_merge_rewrites_only_its_bucket(
    spark, table, awkward_dir, tmp_path
):
    measures = maintenance.HistoryMeasures(spark, str(tmp_path))
    measures.start_from(table("hourly_history"), buckets=8)
    responses_df = table("archive_responses")
    config_df = table("city_config")

    measures.merge(responses_df.filter("city = 'Åsby'"), config_df)
    rewritten_df = spark.read.option("recursiveFileLookup", True).parquet(
        *measures.table.superseded_folders()
    )
    assert 1 <= rewritten_df.select("city").distinct().count() <= 3
    expected = run_sql(sql_of("merge_backfill"), awkward_dir).drop("action")
    assert_same_rows(measures.merge(responses_df, config_df).drop("action"), expected)


def test_daily_mart_handles_split_interrupted_and_replayed_batches(
    spark, table, awkward_dir, tmp_path
):
    processed_df = table("processed_readings")
    mart = maintenance.DailyMart(spark, str(tmp_path))
    first_batch, second_batch, third_batch = (
        processed_df.filter(F.pmod(F.hash("ingested_at"), F.lit(3)) == batch_id)
        for batch_id in range(3)
    )
    mart.merge(first_batch)
    with stopped_before_switching("days"):
        mart.merge(second_batch)
    mart.merge(third_batch)
    assert_matches_sql(
        mart.merge(first_batch), sql_of("incremental_daily_mart"), awkward_dir
    )


def test_correction_lowers_daily_max_and_writes_only_affected_rows(spark, tmp_path):
    def create_batch(*readings: tuple):
        columns = ("observed_at", "ingested_at", "temperature_2m")
        rows = (
            {"city": "A"}
            | dict(zip(columns, (at(day), at(day, hours=lag_hours), temperature)))
            for day, lag_hours, temperature in readings
        )
        return create_df(spark, rows, schemas.READING)

    mart = maintenance.DailyMart(spark, str(tmp_path))
    mart.merge(create_batch(("1970-01-01", 1, 5.0), ("1970-01-02", 1, 99.0)))
    assert collect_sorted_rows(
        mart.merge(create_batch(("1970-01-02", 2, 7.0))),
        "reading_count",
        "max_temperature_c",
    ) == [(1, 5), (1, 7)]
    assert rows_written(tmp_path / "readings") == rows_written(tmp_path / "days") == 3


def test_appends_trigger_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_APPENDS", 2)
    log_table = VersionedTable(spark, str(tmp_path))
    row_counts = []
    for _ in range(9):
        incremental.append_to(log_table, spark.range(1), lambda df: df.distinct())
        row_counts.append(log_table.read().count())
    assert row_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1]


def test_rollup_recomputes_only_affected_city_days(spark, tmp_path):
    tables = [
        VersionedTable(spark, str(tmp_path / name), "observed_at")
        for name in ("readings", "figures")
    ]
    readings = incremental.SlotTable.of_readings(tables[0])
    rollup = incremental.SlotTable(tables[1], DAY)

    def merge(batch_id: int, *keys: tuple[str, int]) -> None:
        rows = (
            {"city": city, "observed_at": at("2026-06-01", days=day)}
            for city, day in keys
        )
        columns = ("city", "observed_at", F.lit(batch_id).alias("load"))
        readings.add(create_df(spark, rows, schemas.READING))
        rollup.follow(readings, lambda affected_df: affected_df.select(*columns))

    merge(1, ("A", 0), ("A", 1), ("B", 0), ("B", 1))
    merge(2, ("A", 0), ("B", 1))
    merge(3)
    assert [batch_id for *_, batch_id in collect_sorted_rows(rollup.read())] == [
        2,
        1,
        1,
        2,
    ]


def test_compaction_preserves_staged_readings_and_writes_one_file_per_day(
    spark, table, awkward_dir, tmp_path
):
    compacted_dir = str(tmp_path / "once")
    recompacted_dir = str(tmp_path / "twice")
    day_count = maintenance.compact_processed(
        spark, table_path(awkward_dir, "processed_readings"), compacted_dir
    ).count()
    assert len(list(tmp_path.glob("once/day=*/part-*"))) == day_count
    assert_same_rows(
        stage_weather(read_processed(spark, compacted_dir)),
        stage_weather(table("processed_readings")),
    )

    assert (
        maintenance.compact_processed(spark, compacted_dir, recompacted_dir)
        .filter("rows_before != rows_after")
        .isEmpty()
    )
    assert_same_rows(
        read_processed(spark, recompacted_dir), read_processed(spark, compacted_dir)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        maintenance.compact_processed(spark, compacted_dir, compacted_dir)


def test_date_range_read_prunes_partitions_and_includes_later_appends(spark, tmp_path):
    def create_readings_df(city: str):
        timestamps = (at("2026-06-01T23:59", days=offset) for offset in range(3))
        return create_df(
            spark,
            ({"city": city, "observed_at": timestamp} for timestamp in timestamps),
            schemas.READING,
        )

    source_dir = str(tmp_path / "old")
    compacted_dir = str(tmp_path / "new")
    day = at("2026-06-02").date()
    append_processed(create_readings_df("A"), source_dir)
    maintenance.compact_processed(spark, source_dir, compacted_dir)
    assert read_processed(
        spark, compacted_dir, first_day=day.replace(month=7)
    ).isEmpty()

    append_processed(create_readings_df("B"), compacted_dir)
    single_day_df = read_processed(spark, compacted_dir, day, day)
    assert collect_sorted_rows(single_day_df, "city", "observed_at") == [
        (city, at("2026-06-02T23:59")) for city in "AB"
    ]
    assert [
        path.split("/")[-2] for path in single_day_df.inputFiles() if "day=" in path
    ] == ["day=2026-06-02"]
    assert (
        read_processed(spark, compacted_dir, last_day=day).count(),
        read_processed(spark, compacted_dir).count(),
    ) == (4, 6)


def test_interrupted_publish_leaves_serving_table_unchanged(spark, table, tmp_path):
    processed_df = table("processed_readings")
    directory_df = table("city_directory")
    serving_table, quarantine_table = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("served", "quarantine")
    )
    publish_validated(processed_df, directory_df, serving_table, quarantine_table)
    assert_same_rows(
        serving_table.read().union(quarantine_table.read().drop("outcome")),
        stage_weather(processed_df),
    )

    rows_before = collect_sorted_rows(serving_table.read())
    with stopped_before_switching("served"):
        publish_validated(
            processed_df.filter("pm10 > 20"),
            directory_df,
            serving_table,
            quarantine_table,
        )
    assert rows_before and collect_sorted_rows(serving_table.read()) == rows_before
