"""Join a large, skewed table (a third of its rows may share one key) to an aggregate with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Left join the non-key columns of ``lookup`` to ``df``; they are null for unmatched rows.

    Spark broadcasts ``lookup`` only if its measured size is small enough. Otherwise, adaptive query execution
    (AQE) splits skewed partitions, provided that both sides come directly from a shuffle. An aggregate joined on
    its own grouping keys would reuse its partitioning and prevent that, so the join key is wrapped in a struct.
    """
    join_key = F.struct(*keys).alias("_key")
    keyed_lookup = (
        (lookup if nulls_match else lookup.dropna(subset=list(keys)))
        .select(join_key, "*")
        .drop(*keys)
    )
    return df.select("*", join_key).join(keyed_lookup, "_key", "left").drop("_key")


def flag_listed(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Add a ``listed`` flag for whether ``lookup`` has a row with the same ``key``. Null keys never match."""
    lookup_keys = lookup.select(key).distinct().withColumn("listed", F.lit(True))
    return join_lookup(df, lookup_keys, [key]).fillna({"listed": False})
