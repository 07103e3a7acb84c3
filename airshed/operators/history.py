"""Transformations of the hourly history: derived columns, column order and filters."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.bands import aqi_category, temperature_band, who_flags
from airshed.functions.times import calendar_columns, month_start, utc_day, within_days
from airshed.session import materialize

# The columns of the published history, in order.
HISTORY_COLUMNS = """
    city country country_name latitude longitude population timezone
    observed_at date month month_name hour weekday
    temperature_2m apparent_temperature relative_humidity_2m wind_speed_10m precipitation weather_code
    temperature_band
    pm2_5 pm10 european_aqi aqi_category ozone nitrogen_dioxide sulphur_dioxide carbon_monoxide
    pm25_exceeds_who_24h pm25_exceeds_who_annual
""".split()


def order_columns(
    df: DataFrame, column_order: Sequence[str] = HISTORY_COLUMNS
) -> DataFrame:
    """Order columns by ``column_order``, ignoring missing ones; other columns follow in their original order."""
    positions = {name: index for index, name in enumerate(column_order)}
    return df.select(
        *sorted(df.columns, key=lambda name: positions.get(name, len(positions)))
    )


def enrich_history(hourly_readings: DataFrame) -> DataFrame:
    """Add the UTC calendar columns, temperature band, AQI category and WHO guideline flags."""
    bands = {"temperature_band": temperature_band(), "aqi_category": aqi_category()}
    return order_columns(
        hourly_readings.withColumns(
            calendar_columns("observed_at") | bands | who_flags()
        )
    )


def prepare_for_reporting(history: DataFrame) -> DataFrame:
    """Add a ``day`` column and cast every metric to double, for use in charts and spreadsheets."""
    metric_casts = {metric: F.col(metric).cast("double") for metric in schemas.METRICS}
    return history.withColumns(metric_casts | {"day": utc_day("observed_at")})


def union_readings(**sources: DataFrame) -> DataFrame:
    """Union tables by column name, with nulls for missing columns; ``source`` names each row's table."""
    labelled = (
        df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


@dataclass(frozen=True)
class Selection:
    """Filter criteria for countries (by name), cities and a UTC date range.

    ``None`` matches everything, and an empty list matches nothing. The date range is inclusive and applies
    only when both bounds are set.
    """

    countries: Sequence[str] | None = None
    cities: Sequence[str] | None = None
    first_day: date | None = None
    last_day: date | None = None


def build_outline(history: DataFrame) -> DataFrame:
    """Return the first and last hour per city, country and month, which is enough for filters and chart axes."""
    by_month = history.groupBy("city", "country_name", month_start("observed_at"))
    bounds = by_month.agg(
        F.array(F.min("observed_at"), F.max("observed_at")).alias("ends")
    )
    return bounds.select("city", "country_name", F.explode("ends").alias("observed_at"))


def get_cities_in_countries(history: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Return the distinct cities that have a row in any of the given countries."""
    return (
        history.filter(F.col("country_name").isin(list(countries)))
        .select("city")
        .distinct()
    )


def filter_readings(
    history: DataFrame, selection: Selection, outline: DataFrame | None = None
) -> DataFrame:
    """Return the rows that match ``selection``.

    A country filter keeps all rows of that country's cities, even those stored under another country name.
    The cities are looked up in ``outline`` if it is provided.
    """
    if selection.cities is not None:
        history = history.filter(F.col("city").isin(list(selection.cities)))
    if selection.countries is not None:
        # Materializing gives the city list a known size, so a small one is broadcast and the history is not shuffled.
        cities = materialize(
            get_cities_in_countries(
                history if outline is None else outline, selection.countries
            )
        )
        history = history.join(cities, "city", "left_semi")
    if selection.first_day and selection.last_day:
        history = history.filter(
            within_days("observed_at", selection.first_day, selection.last_day)
        )
    return history
