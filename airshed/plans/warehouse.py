"""Load the warehouse, build its models and run data quality checks."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.bands import AQI_LABELS
from airshed.operators import models
from airshed.operators.checks import (
    AcceptedValues,
    NotNull,
    Relations,
    Relationships,
    Unique,
    run_checks,
)
from airshed.session import run_concurrently, scratch_space, create_local_df
from airshed.sources.city_files import read_city_directory
from airshed.sources.processed import read_processed
from airshed.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Warehouse table and view names.
RAW = "weather_readings"
CITIES = "cities"
STAGED_WEATHER = "stg_weather"
STAGED_CITIES = "stg_cities"
FACT = "fct_weather_readings"
CITY_MART = "agg_weather_by_city"
COUNTRY_MART = "agg_air_quality_by_country"

PRIMARY_KEYS = {
    CITIES: "city",
    STAGED_CITIES: "city",
    FACT: "reading_id",
    CITY_MART: "city",
    COUNTRY_MART: "country",
}
MODEL_CHECKS = (
    *(
        check(relation, key)
        for relation, key in PRIMARY_KEYS.items()
        for check in (NotNull, Unique)
    ),
    *(
        NotNull(relation, column)
        for relation in (STAGED_WEATHER, FACT)
        for column in schemas.READING_KEY
    ),
    NotNull(CITIES, "country"),
    Relationships(STAGED_WEATHER, "city", parent=STAGED_CITIES),
    AcceptedValues(STAGED_WEATHER, "aqi_category", accepted=AQI_LABELS),
)


class ChecksFailedError(RuntimeError):
    """At least one data quality check failed; ``report`` contains the results of all checks."""

    def __init__(self, failed_checks: list[str], report: DataFrame):
        super().__init__(f"data checks failed: {', '.join(failed_checks)}")
        self.report = report


def register_relations(warehouse: Warehouse) -> Relations:
    """Register the stored tables and their staging views in this session; return them by name."""
    table_names = filter(
        warehouse.has_table, (RAW, CITIES, FACT, CITY_MART, COUNTRY_MART)
    )
    relations = {name: warehouse.table(name) for name in table_names}
    views = (
        (STAGED_WEATHER, RAW, models.stage_weather),
        (STAGED_CITIES, CITIES, models.stage_cities),
    )
    for name, source, transform in views:
        if source in relations:
            relations[name] = warehouse.publish_view(name, transform(relations[source]))
    return relations


def load_raw(warehouse: Warehouse, processed_folder: str) -> int:
    """Overwrite the raw table from the processed store and return the number of rows loaded.

    If the store is empty, the table is left unchanged, or created empty if it does not exist.
    """
    readings = read_processed(warehouse.spark, processed_folder)
    if readings.isEmpty():
        log.info("%s is empty; the raw table stays as it is", processed_folder)
        if not warehouse.has_table(RAW):
            warehouse.replace_table(RAW, readings)
        return 0
    load_metrics = Observation()
    warehouse.replace_table(
        RAW, readings.observe(load_metrics, F.count("*").alias("rows"))
    )
    log.info("the raw table now has %d rows", load_metrics.get["rows"])
    return load_metrics.get["rows"]


def load_cities(warehouse: Warehouse, directory: DataFrame | str) -> DataFrame:
    """Overwrite the city table from ``directory`` (a DataFrame or CSV path); publish and return its staging view."""
    directory_df = (
        read_city_directory(warehouse.spark, directory)
        if isinstance(directory, str)
        else directory
    )
    cities = warehouse.replace_table(CITIES, directory_df.drop("line_no"))
    return warehouse.publish_view(STAGED_CITIES, models.stage_cities(cities))


def materialize_models(
    warehouse: Warehouse, raw: DataFrame, cities: DataFrame
) -> Relations:
    """Publish the staging views, rebuild the fact table and both downstream marts, and return them by name."""
    staged_weather = warehouse.publish_view(STAGED_WEATHER, models.stage_weather(raw))
    staged_cities = warehouse.publish_view(STAGED_CITIES, models.stage_cities(cities))
    fact = warehouse.replace_table(
        FACT, models.build_fact_readings(staged_weather, staged_cities)
    )
    totals = models.aggregate_city_totals(fact, "country_name")
    city_mart, country_mart = run_concurrently(
        warehouse.spark,
        lambda: publish_city_mart(warehouse, totals),
        lambda: publish_country_mart(warehouse, totals),
    )
    return {
        CITIES: cities,
        STAGED_WEATHER: staged_weather,
        STAGED_CITIES: staged_cities,
        FACT: fact,
        CITY_MART: city_mart,
        COUNTRY_MART: country_mart,
    }


def publish_city_mart(warehouse: Warehouse, totals: DataFrame) -> DataFrame:
    """Overwrite the city mart and return the stored table."""
    return warehouse.replace_table(
        CITY_MART, models.weather_by_city(totals).sortWithinPartitions("city")
    )


def publish_country_mart(warehouse: Warehouse, totals: DataFrame) -> DataFrame:
    """Overwrite the ranked country mart and return the stored table."""
    with scratch_space(warehouse.spark):
        return warehouse.replace_table(
            COUNTRY_MART, models.rank_countries(models.air_quality_by_country(totals))
        )


def compute_mart_totals(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the totals for both marts without the fact table, aggregating by city before joining the directory."""
    return models.with_city_attributes(
        models.aggregate_city_totals(models.stage_weather(raw)), cities
    )


def build_models(raw: DataFrame, cities: DataFrame) -> Relations:
    """Build the same relations as :func:`materialize_models` without writing them, so they can be validated first."""
    staged_weather = models.stage_weather(raw)
    totals = compute_mart_totals(raw, cities)
    return {
        CITIES: cities,
        STAGED_WEATHER: staged_weather,
        STAGED_CITIES: models.stage_cities(cities),
        FACT: models.build_fact_readings(staged_weather, cities),
        CITY_MART: models.weather_by_city(totals),
        COUNTRY_MART: models.air_quality_by_country(totals),
    }


def check_models(relations: Relations) -> DataFrame:
    """Run all seventeen checks and return the report. Raise :class:`ChecksFailedError` with the report if any fail."""
    results = run_checks(relations, MODEL_CHECKS)
    rows = results.collect()
    report = create_local_df(results.sparkSession, rows, results.schema)
    failed_checks = [
        f"{row.check_name} on {row.relation}.{row.column_name}"
        for row in rows
        if not row.passed
    ]
    if failed_checks:
        raise ChecksFailedError(failed_checks, report)
    return report
