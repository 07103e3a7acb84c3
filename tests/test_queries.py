"""Tests for every query against its reference SQL on realistic, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from airshed.plans.landing import NothingFetched
from airshed.queries.catalog import QUERIES, sql_of
from tests.support import assert_matches_sql, get_physical_plan

QUERIES_REJECTING_EMPTY_INPUT = {
    "poll_to_landing",
    "backfill_history",
    "live_run_end_to_end",
}

# An unpartitioned window appears in the plan with an empty or missing list of partition keys.
UNPARTITIONED_WINDOW = (
    r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) NULLS)"
)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Yield a future per selected query with its rows and the physical plans of its result and intermediate writes.

    Queries run concurrently because small ones spend most of their time waiting.
    """
    sc = spark.sparkContext
    original_parquet = DataFrameWriter.parquet
    plans = {name: [] for name in QUERIES}

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans[sc.getLocalProperty("query")].append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def run_query(name: str):
        sc.setLocalProperty("query", name)
        result_df = QUERIES[name](spark, data_dir)
        return result_df.toArrow(), "\n".join(
            [*plans[name], get_physical_plan(result_df)]
        )

    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }
    with patch.object(
        DataFrameWriter, "parquet", capture_plan_and_write
    ), ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_and_has_scalable_plan(
    name, outcomes, data_dir, empty_dir
):
    if data_dir == empty_dir and name in QUERIES_REJECTING_EMPTY_INPUT:
        assert isinstance(outcomes[name].exception(), NothingFetched)
        return
    rows, plan = outcomes[name].result()
    if sql_of(name):
        assert_matches_sql(rows, sql_of(name), data_dir)
    assert rows.num_rows > 0 or data_dir == empty_dir
    assert not re.search(
        f"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|{UNPARTITIONED_WINDOW}",
        plan,
    )
