"""Tests for the corpus jobs under worker failures and data skew (a third of rows share one key). All data is synthetic."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from airshed.llm import queries, simhash, token_files, warc_files
from airshed.llm.tasks import map_batches
from airshed.session import SETTINGS, SHARED_FOLDER_SETTING
from tests.support import at, get_physical_plan, collect_sorted_rows


def map_batches_dying_once(rows, function, result):
    """Kill the worker on each task's first attempt, after all processing and file writes but before it reports to Spark."""

    def crash_on_first_attempt(batches):
        output_batches = list(function(batches))
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        yield from output_batches

    return map_batches(rows, crash_on_first_attempt, result)


def run_round_trip_queries(spark: SparkSession, data_dir: str) -> list[list[tuple]]:
    return [
        collect_sorted_rows(query(spark, data_dir))
        for query in (queries.token_index, queries.archived_pages)
    ]


def with_dying_workers(shared_folder: str, data_dir: str) -> list[list[tuple]]:
    """Run the queries with worker crashes. Needs a separate process, as the default local session never retries tasks."""
    settings = SETTINGS | {
        SHARED_FOLDER_SETTING: shared_folder,
        "spark.sql.shuffle.partitions": "4",
    }
    with (
        SparkSession.builder.master("local[4,2]")
        .config(map=settings)
        .getOrCreate() as spark,
        patch.object(token_files, "map_batches", map_batches_dying_once),
        patch.object(warc_files, "map_batches", map_batches_dying_once),
    ):
        spark.sparkContext.setLogLevel("OFF")
        return run_round_trip_queries(spark, data_dir)


def test_token_files_and_archives_are_identical_after_task_retries(
    spark, sample_dir, tmp_path
):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        retry_future = pool.submit(with_dying_workers, str(tmp_path), sample_dir)
        assert run_round_trip_queries(spark, sample_dir) == retry_future.result()
    for pattern in ("*.tokens", "*.warc.gz"):
        output_files = list(tmp_path.rglob(pattern))
        assert (
            len(output_files)
            == 2 * spark.read.parquet(str(output_files[0].parent / "manifest")).count()
        )


@pytest.fixture
def skew_at_any_size(scattered, configure) -> None:
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )


def test_grouping_hot_fingerprint_uses_skew_join(spark, skew_at_any_size):
    fingerprint = F.xxhash64(F.expr("IF(id % 3 = 0, 0, id % 300)")).alias("fingerprint")
    groups = simhash.group_fingerprints(
        spark.range(0, 30_000, 1, 8).select(F.col("id").alias("doc_id"), fingerprint)
    )
    assert groups.toArrow()["component_id"].to_pylist().count(0) == 10_000
    assert "skew=true" in get_physical_plan(groups)


def test_revisit_records_for_hot_payload_are_split_across_tasks(
    spark, skew_at_any_size, tmp_path
):
    html = F.expr("IF(id % 3 = 0, 'not found', string(id % 1500))").alias("html")
    url = F.sha2(F.col("id").cast("string"), 512).alias("url")
    pages = spark.range(0, 3000, 1, 8).select(F.col("id").alias("page_id"), url, html)
    warc_files.write_archives(pages, str(tmp_path), at("2026-01-01"))
    capture_counts = [
        row.n_captures
        for row in spark.read.parquet(str(tmp_path / "manifest")).collect()
    ]
    assert sum(capture_counts) == 3000 and max(capture_counts) < 750
