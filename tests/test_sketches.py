"""Compare sketch estimates with exact results, merging sketches across partitions."""

import math

import pytest
from pyspark.sql import functions as F

from airshed.analytics import sketches
from airshed.queries import sql
from airshed.sources.tables import read_table
from tests.support import run_sql

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_tolerance(spark, data_dir):
    sorted_values_sql = f"""WITH {sql.METRIC_VALUES}
        SELECT country, metric, list(amount ORDER BY amount) FROM metric_values WHERE amount IS NOT NULL GROUP BY ALL"""
    values_by_group = {
        row[:2]: row[2]
        for row in zip(*run_sql(sorted_values_sql, data_dir).to_pydict().values())
    }
    estimates = sketches.estimate_pollutant_percentiles(
        read_table(spark, data_dir, "hourly_history").repartition(5)
    ).collect()

    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group[row.country, row.metric]
        value_count = len(values)
        assert (row.value_count, row.max_value) == (value_count, values[-1])
        assert row.p50 <= row.p90 <= row.p98 <= row.max_value
        for column, quantile in sketches.PERCENTILES.items():
            min_rank = math.floor((quantile - 0.002) * value_count)
            max_rank = math.ceil((quantile + 0.002) * value_count + 1)
            assert (
                values[max(min_rank, 1) - 1]
                <= row[column]
                <= values[min(max_rank, value_count) - 1]
            )


def test_distinct_counts_from_merged_sketches_are_within_five_percent(spark, data_dir):
    counts_sql = f"""
        SELECT ['country_day', 'country', NULL, 'all'][grouping(country, day) + 1], country, day,
            count(*), count(DISTINCT city), count(DISTINCT (city, weather.time))
        FROM (SELECT *, ({sql.parse_minute_timestamp("weather.time")})::DATE AS day FROM landing_records)
        WHERE city IS NOT NULL AND day IS NOT NULL GROUP BY ROLLUP (country, day)"""
    exact_counts = {
        row[:3]: row[3:]
        for row in zip(*run_sql(counts_sql, data_dir).to_pydict().values())
    }
    records = read_table(spark, data_dir, "landing_records")
    is_first_load = F.hash("ingested_at") % 2 == 0
    sketches_df = sketches.build_daily_sketches(records.filter(is_first_load)).union(
        sketches.build_daily_sketches(records.filter(~is_first_load))
    )
    estimates = {
        row[:3]: row[3:]
        for row in sketches.estimate_distinct_readings(sketches_df).collect()
    }

    assert estimates.keys() == exact_counts.keys()
    for group, (records, *distinct_counts) in exact_counts.items():
        assert estimates[group] == (
            records,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )


def test_finds_overpolled_cities_when_cardinality_exceeds_sketch_capacity(spark):
    # The first three cities occupy contiguous ID ranges, 'everywhere' is spread across partitions,
    # and the rest have one record each.
    city_expr = """CASE WHEN id < 200000 THEN 'hot' WHEN id < 201200 THEN 'just enough' WHEN id < 201799 THEN 'too few'
        WHEN id >= 600000 THEN NULL WHEN id % 300 = 0 THEN 'everywhere' ELSE string(id) END"""
    records = spark.range(0, 650_000, numPartitions=7).select(
        F.expr(city_expr).alias("city")
    )
    overpolled_cities = sketches.find_overpolled_cities(records).collect()
    expected = {"hot": 200_000, "just enough": 1200, "everywhere": 1327}
    assert {row.city: row.records for row in overpolled_cities} == pytest.approx(
        expected, abs=600
    )
    assert {row.total_records for row in overpolled_cities} == {600_000}


def test_overpolled_cities_satisfy_frequency_and_error_bounds(spark, data_dir):
    records = read_table(spark, data_dir, "landing_records")
    exact_counts = dict(records.dropna(subset="city").groupBy("city").count().collect())
    total = sum(exact_counts.values())
    estimates = {
        row.city: row.records
        for row in sketches.find_overpolled_cities(records).collect()
    }
    assert {
        city for city, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for city, count in estimates.items():
        assert (
            exact_counts[city] >= 0.001 * total
            and abs(count - exact_counts[city]) <= 0.001 * total
        )
