"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from airshed import schemas, session
from airshed.analytics.anomalies import STUCK_CHECK_MEASURES
from airshed.operators import archive, models, polls, proximity
from airshed.operators.checks import Relationships
from airshed.operators.cities import build_city_reference
from airshed.plans.publishing import with_outcome
from airshed.queries.catalog import QUERIES
from airshed.sources.tables import read_table
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    return lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("enrich_history", 0),
        ("explode_hourly", 0),
        ("clean_readings", 1),
        ("stage_weather", 1),
        ("join_weather_air", 1),
        ("daily_series", 1),
        ("rolling_24h_pm25", 1),
        ("fill_short_gaps", 1),
        ("pm25_outliers", 1),
        ("measure_correlations", 1),
        ("pm25_weather_regression", 1),
    ],
)
def test_plan_has_single_scan_and_no_extra_shuffles(plan, name, shuffles):
    assert (plan(name).count("FileScan"), plan(name).count("Exchange")) == (1, shuffles)


def test_repartitioning_input_parallelizes_single_file_parsing(spark, sample_dir):
    hourly_df = archive.explode_hourly(
        read_table(spark, sample_dir, "archive_responses").repartition(4)
    )
    assert hourly_df.select(F.spark_partition_id()).distinct().count() == 4


def test_panel_query_prunes_unused_columns(plan):
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan("daily_wind_pm25"))
    assert (
        read_schema
        == "city:string,observed_at:timestamp,wind_speed_10m:double,pm2_5:double"
    )


def test_stuck_value_detection_shuffles_one_row_per_reading(spark, sample_dir, capsys):
    QUERIES["stuck_values"](spark, sample_dir).explain("formatted")
    shuffle_input = re.search(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )[1]
    assert re.findall(r"(\w+)#", shuffle_input) == [
        "_block",
        "city",
        "observed_at",
        *STUCK_CHECK_MEASURES,
    ]


@pytest.mark.parametrize(
    ("adaptive", "n_tasks"),
    [
        ({}, 8),
        ({"coalescePartitions.initialPartitionNum": 20}, 20),
        (
            {
                "coalescePartitions.initialPartitionNum": 2,
                "coalescePartitions.enabled": False,
            },
            8,
        ),
        ({"coalescePartitions.initialPartitionNum": 2, "enabled": False}, 8),
    ],
)
def test_hourly_sort_uses_all_configured_shuffle_partitions(
    spark, sample_dir, configure, adaptive, n_tasks
):
    configure({f"spark.sql.adaptive.{name}": value for name, value in adaptive.items()})
    assert (
        QUERIES["rolling_24h_pm25"](spark, sample_dir).rdd.getNumPartitions() == n_tasks
    )


def test_date_filter_is_pushed_down_and_small_city_list_is_broadcast(plan):
    summary_plan = plan("selection_summary")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(observed_at.*LessThan\(observed_at",
        summary_plan,
    )
    assert "BroadcastHashJoin" in summary_plan


def test_filters_do_not_duplicate_json_parsing(plan):
    assert plan("read_landing").count("from_json(StructField(city") == 1
    assert plan("join_weather_air").count("from_json(StructField(hourly") == len(
        polls.ENDPOINTS
    )


@pytest.mark.parametrize(
    "job", ["fact", "orphans", "publishing", "landing", "fetch report", "city list"]
)
def test_skew_join_splits_hot_key_when_city_table_cannot_be_broadcast(
    spark, sample_dir, configure, job
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )

    def create_skewed_df(schema, **columns):
        columns["city"] = F.expr("IF(id % 3 = 0, 'Hot', string(id % 1000))")
        select_exprs = (
            columns.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in schema
        )
        return session.materialize(spark.range(30_000).select(*select_exprs))

    cities_df = read_table(spark, sample_dir, "city_directory")
    row_id = F.col("id")
    if job in ("landing", "fetch report"):
        responses_df = create_skewed_df(
            schemas.RESPONSE, response_id=row_id, ingested_at=row_id
        )
        joined_df = (
            polls.assemble_landing if job == "landing" else archive.fetch_report
        )(responses_df, cities_df)
    elif job == "city list":
        joined_df = build_city_reference(
            create_skewed_df(schemas.CITY_CONFIG, entry_no=row_id), cities_df
        )
    else:
        raw_df = create_skewed_df(
            schemas.READING,
            observed_at=F.timestamp_seconds(row_id),
            country=F.lit("XA"),
        )
        joined_df = {
            "fact": lambda: models.build_fact_readings(
                models.stage_weather(raw_df), cities_df
            ),
            "orphans": lambda: Relationships("raw", "city", "cities").failing(
                {"raw": raw_df, "cities": cities_df}
            ),
            "publishing": lambda: with_outcome(raw_df, cities_df),
        }[job]()
    assert joined_df.toArrow().num_rows == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def create_nearby_cities_df(spark, city_count: int, latitude: float = 50.0):
    """Create a DataFrame of synthetic cities within a few hundred metres of each other."""
    offset = F.col("id") / city_count / 500
    city = F.concat_ws(" ", F.lit(latitude), "id").alias("city")
    return spark.range(city_count).select(
        city, (latitude + offset).alias("latitude"), F.lit(10.0).alias("longitude")
    )


def test_pair_tiling_bounds_replication_and_tile_size_in_dense_cluster(spark):
    assignments = proximity.assign_pair_tiles(
        create_nearby_cities_df(spark, 200), radius_km=50, tile_cities=20
    ).collect()
    tile_sizes = Counter(
        tile for row in assignments for tile in row.city_a_tiles + row.city_b_tiles
    )
    assert len(assignments) == 200 and tile_sizes.total() <= 200 * 20
    assert len(tile_sizes) == 100 and max(tile_sizes.values()) < 70


def test_dense_cell_neighbour_comparison_is_split_across_partitions(spark, scattered):
    cities_df = (
        create_nearby_cities_df(spark, 200)
        .union(create_nearby_cities_df(spark, 200, latitude=50.44))
        .withColumn("day", F.lit(date(2026, 1, 1)))
    )
    nearby_df = proximity.find_sites_near_other_cells(
        proximity.with_fine_cell(cities_df, 50), 50, sites_per_key=10
    )
    partition_sizes = Counter(
        row[0] for row in nearby_df.select(F.spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total() == 200
        and len(partition_sizes) >= 4
        and max(partition_sizes.values()) < 100
    )
