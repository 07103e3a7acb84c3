"""Validate readings before publishing them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.bands import AQI_LABELS
from airshed.operators.latest import get_latest_readings
from airshed.operators.lookup import join_lookup, flag_listed
from airshed.session import cached, materialize
from airshed.sources.versioned import VersionedTable

PUBLISHED = "published"


def with_outcome(processed: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the latest version of each reading with its ``outcome``: the first validation error, or ``published``."""
    join_keys = ["city", "country"]
    match_counts = directory.groupBy(*join_keys).agg(F.count("*").alias("matches"))
    locations = flag_listed(
        join_lookup(processed.select(*join_keys).distinct(), match_counts, join_keys),
        directory,
        "city",
    )
    location_error = (
        F.when(~F.col("listed"), "unknown_city")
        .when(F.col("matches").isNull(), "wrong_country")
        .when(F.col("matches") > 1, "ambiguous_city")
    )
    # Validate each location once. Only invalid ones, usually few enough to broadcast, are joined to the readings.
    invalid_locations = materialize(
        locations.select(*join_keys, location_error.alias("fault")).dropna(
            subset="fault"
        )
    )
    category_error = F.when(~F.col("aqi_category").isin(*AQI_LABELS), "bad_category")
    outcome = F.coalesce("fault", category_error, F.lit(PUBLISHED)).alias("outcome")
    return join_lookup(
        get_latest_readings(processed), invalid_locations, join_keys, nulls_match=True
    ).select(*processed.columns, outcome)


def publish_validated(
    processed: DataFrame,
    directory: DataFrame,
    serving_table: VersionedTable,
    quarantine_table: VersionedTable,
) -> None:
    """Quarantine invalid readings, then publish the valid ones.

    The serving table is replaced atomically as the last step, so an interruption leaves its previous version readable.
    """
    is_valid = F.col("outcome") == PUBLISHED
    with cached(with_outcome(processed, directory)) as checked:
        quarantine_table.replace(checked.filter(~is_valid))
        serving_table.replace(checked.filter(is_valid).drop("outcome"))
