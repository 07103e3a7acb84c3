"""Deduplication that keeps one whole row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.schemas import READING_KEY

# Keep the latest ingestion. The two measures, and then all other columns, are only tie-breakers.
READING_PRECEDENCE = ("ingested_at", "temperature_2m", "wind_speed_10m")


def greatest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the greatest row per key, ordered by ``precedence`` and then the other columns; nulls sort lowest.

    The ordering is total, so the result is deterministic regardless of partitioning or input order.
    Partial aggregation shuffles only one row per key and task, even for skewed keys.
    ``aggregates`` add or replace columns with values aggregated over all rows of the key.
    """
    excluded_cols = {*keys, *precedence, *aggregates}
    order_cols = [
        *precedence,
        *(name for name in rows.columns if name not in excluded_cols),
    ]
    deduplicated = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_cols)).alias("_winner"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    output_cols = dict.fromkeys([*rows.columns, *aggregates])
    return deduplicated.select(
        *(f"_winner.{name}" if name in order_cols else name for name in output_cols)
    )


def get_latest_readings(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the most recently ingested version of each reading, including any null values."""
    return greatest_per_key(readings, READING_KEY, READING_PRECEDENCE, **aggregates)
