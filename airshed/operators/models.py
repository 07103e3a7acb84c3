"""The warehouse models: two staging views, the fact table and two marts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions import exact
from airshed.functions.bands import temperature_band
from airshed.functions.keys import reading_id
from airshed.operators.latest import get_latest_readings
from airshed.operators.ranking import add_row_numbers

# Warehouse column names for the measures, suffixed with their units.
STAGING_RENAMES = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "wind_speed_10m": "wind_speed_kmh",
}

# The columns of the fact table, in order.
FACT_COLUMNS = """
    reading_id city country country_name population timezone observed_at temperature_c humidity_pct
    wind_speed_kmh weather_code pm10 pm2_5 european_aqi ozone aqi_category temperature_band ingested_at
""".split()

# The measures that each mart averages, mapped to their published number of decimal places.
WEATHER_DIGITS = {"temperature_c": 2, "humidity_pct": 1}
AIR_DIGITS = {"pm2_5": 2, "pm10": 2, "european_aqi": 1, "ozone": 1}


def stage_weather(raw: DataFrame) -> DataFrame:
    """Return the latest version of each raw reading, with the warehouse column names."""
    return get_latest_readings(raw.select(*schemas.READING.names)).withColumnsRenamed(
        STAGING_RENAMES
    )


def stage_cities(directory: DataFrame) -> DataFrame:
    """Return all directory rows, with the coordinate columns renamed to distinguish them from the readings'."""
    return directory.select(*schemas.CITY_FACTS.names).withColumnsRenamed(
        {"latitude": "city_latitude", "longitude": "city_longitude"}
    )


def with_city_attributes(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Left join the directory attributes on city and country.

    Duplicate directory rows fan out the join, which the uniqueness checks then report. The directory
    grows with the data, so there is no broadcast hint: Spark broadcasts it only while its measured size is
    small, and otherwise splits skewed partitions.
    """
    attributes = cities.select(
        "city", "country", "country_name", "population", "timezone"
    )
    return df.join(attributes, ["city", "country"], "left")


def build_fact_readings(staged: DataFrame, cities: DataFrame) -> DataFrame:
    """Build the fact table by adding a reading ID, city attributes and a temperature band to staged readings."""
    derived_cols = {
        "reading_id": reading_id(),
        "temperature_band": temperature_band("temperature_c"),
    }
    return (
        with_city_attributes(staged, cities)
        .withColumns(derived_cols)
        .select(*FACT_COLUMNS)
    )


def add_up_totals(totals: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("reading_count").alias("reading_count"),
        *(exact.add_up(name).alias(name) for name in WEATHER_DIGITS | AIR_DIGITS),
        F.min("coldest").alias("coldest"),
        *(
            F.max(name).alias(name)
            for name in ("warmest", "wind_speed_kmh", "latest_observed_at")
        ),
    )


def aggregate_city_totals(readings: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Aggregate staged or fact rows into mergeable totals per city, from which both marts are built.

    City attributes can be joined to these totals instead of to the readings, with the same result.
    """
    row_totals = {
        name: exact.to_exact_total(name) for name in WEATHER_DIGITS | AIR_DIGITS
    } | {
        "reading_count": F.lit(1),
        "coldest": F.col("temperature_c"),
        "warmest": F.col("temperature_c"),
        "latest_observed_at": F.col("observed_at"),
    }
    return add_up_totals(
        readings.withColumns(row_totals), ["city", "country", *extra_keys]
    )


def _rounded_means(digits_by_measure: dict[str, int]) -> list[Column]:
    return [
        exact.rounded_mean(name, digits, exact.RoundingMode.AWAY_FROM_ZERO).alias(
            f"avg_{name}"
        )
        for name, digits in digits_by_measure.items()
    ]


def weather_by_city(totals: DataFrame) -> DataFrame:
    """Build the city mart from the output of :func:`aggregate_city_totals`."""
    avg_temperature, avg_humidity = _rounded_means(WEATHER_DIGITS)
    return add_up_totals(totals, ["city", "country"]).select(
        "city",
        "country",
        "reading_count",
        avg_temperature,
        F.round("coldest", 2).alias("min_temperature_c"),
        F.round("warmest", 2).alias("max_temperature_c"),
        avg_humidity,
        F.round("wind_speed_kmh", 1).alias("max_wind_speed_kmh"),
        "latest_observed_at",
    )


def air_quality_by_country(totals: DataFrame) -> DataFrame:
    """Build the country mart, weighting all readings equally.

    ``totals`` is the output of :func:`aggregate_city_totals` with a ``country_name`` column.
    """
    keys = ["country", "country_name"]
    return add_up_totals(totals, keys).select(
        *keys, "reading_count", *_rounded_means(AIR_DIGITS), "latest_observed_at"
    )


def rank_countries(mart: DataFrame) -> DataFrame:
    """Add ``position`` to the country mart, ranking the worst average AQI first."""
    tie_breakers = map(F.asc_nulls_last, ("country", "country_name"))
    return add_row_numbers(mart, [F.desc_nulls_last("avg_european_aqi"), *tie_breakers])
