"""Per-city time series operations that avoid processing all of a city's rows in one task.

Data is partitioned by city and time block. Block boundaries are handled either by replicating overlapping
rows beforehand or by merging one or two boundary rows per block afterwards.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airshed.functions.times import DAY, HOUR, add_seconds, seconds_between, time_bucket
from airshed.session import get_shuffle_partitions

BLOCK_S = 30 * DAY
HOURS_PER_WORD = 62

Combine = Callable[[str], Column]


def with_lookback_columns(
    df: DataFrame,
    lookback_s: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    block_s: int = BLOCK_S,
) -> DataFrame:
    """Add per-city window columns that look back at most ``lookback_s`` seconds from each ``observed_at``.

    ``build_columns`` receives the window spec, which is ordered by epoch second.
    """
    source_block = time_bucket("observed_at", block_s)
    target_blocks = F.sequence(
        source_block, time_bucket(add_seconds("observed_at", lookback_s), block_s)
    )

    # Repartition before deriving the sort key to avoid shuffling each timestamp twice. The explicit partition count
    # stops Spark from coalescing small partitions into larger sorts.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    replicated = df.select(F.explode(target_blocks).alias("_block"), "*").repartition(
        num_partitions, "_block", "city"
    )
    return (
        replicated.withColumn("_second", F.unix_seconds("observed_at"))
        .withColumns(
            build_columns(Window.partitionBy("_block", "city").orderBy("_second"))
        )
        .filter(F.col("_block") == source_block)
        .drop("_block", "_second")
    )


def instants_to_spans(df: DataFrame, time_col: str = "observed_at") -> DataFrame:
    """Convert timestamps to zero-length spans."""
    return df.withColumns(
        {"started_at": F.col(time_col), "ended_at": F.col(time_col)}
    ).drop(time_col)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap_s: int, **combine: Combine
) -> DataFrame:
    """Merge spans (``started_at`` to ``ended_at``) that share a key and are at most ``max_gap_s`` apart.

    ``combine`` maps each additional column to an aggregate function. All spans for a key are processed in one task,
    so pass raw timestamps through :func:`find_spells` first.
    """
    gap_duration = F.make_interval(
        secs=seconds_between("started_at", "ended_at") + max_gap_s
    )
    agg_funcs = {"started_at": F.min, "ended_at": F.max} | combine
    sessions = spans.groupBy(*keys, F.session_window("started_at", gap_duration))
    return sessions.agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    ).drop("session_window")


def find_spells(
    spans: DataFrame, keys: Sequence[str], max_gap_s: int, **combine: Combine
) -> DataFrame:
    """Like :func:`merge_spans`, but scales to any number of spans per key. Each must fall within one UTC day."""
    bucketed = spans.withColumn("_block", time_bucket("started_at", BLOCK_S))
    block_spans = merge_spans(bucketed, [*keys, "_block"], max_gap_s, **combine)

    # A span more than max_gap_s from both block boundaries cannot merge further, so it gets its own grouping key.
    padded_start = add_seconds("started_at", -max_gap_s)
    padded_end = add_seconds("ended_at", max_gap_s)
    interior_key = F.when(
        time_bucket(padded_start, BLOCK_S) == time_bucket(padded_end, BLOCK_S),
        F.col("started_at"),
    )
    merged = merge_spans(
        block_spans.withColumn("_final", interior_key),
        [*keys, "_final"],
        max_gap_s,
        **combine
    )
    return merged.drop("_final")


def with_next_timestamp(df: DataFrame, time_col: str, output_col: str) -> DataFrame:
    """Add the city's next ``time_col`` as ``output_col``, with no gap limit. Timestamps must be unique per city."""
    window = Window.partitionBy("city", time_bucket(time_col, BLOCK_S)).orderBy(
        time_col
    )
    windowed = df.withColumns(
        {
            output_col: F.lead(time_col).over(window),
            "_before": F.lag(time_col).over(window),
        }
    )

    # Only the first and last rows of each block share a per-city window; resolved interior rows get unique keys.
    interior_key = F.when(
        F.col(output_col).isNotNull() & F.col("_before").isNotNull(), F.col(time_col)
    )
    next_across_blocks = F.lead(time_col).over(
        Window.partitionBy("city", interior_key).orderBy(time_col)
    )
    return windowed.withColumn(
        output_col, F.coalesce(output_col, next_across_blocks)
    ).drop("_before")


def get_coverage_spans(df: DataFrame) -> DataFrame:
    """Return spans of consecutive clock hours that together cover each city's ``observed_at`` values.

    Hours are packed into bitmaps, one bit per hour, before the shuffle. Spans are extracted from each bitmap
    separately, so a long run is returned as several adjacent spans.
    """
    hour = time_bucket("observed_at", HOUR)
    bitmaps = (
        df.select(
            "city",
            hour.alias("hour"),
            F.pmod(hour, F.lit(HOURS_PER_WORD)).cast("int").alias("bit"),
        )
        .groupBy("city", (F.col("hour") - F.col("bit")).alias("base"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    )

    # x & ~(x + 1) isolates the trailing ones, so its bit count is the run length.
    shifted_bits = F.expr("shiftright(bits, bit)")
    run_length = F.bit_count(shifted_bits.bitwiseAND(F.bitwise_not(shifted_bits + 1)))
    first_hour = F.col("base") + F.col("bit")
    return (
        bitmaps.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WORD - 1)))
        )
        .filter("getbit(bits & ~shiftleft(bits, 1), bit) = 1")
        .select(
            "city",
            F.timestamp_seconds(first_hour * HOUR).alias("started_at"),
            F.timestamp_seconds((first_hour + run_length - 1) * HOUR).alias("ended_at"),
        )
    )
