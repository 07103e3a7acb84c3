"""Global row numbering without moving the table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.literals import typed_literal
from airshed.session import materialize


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    within: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers ordered by ``order_by``, restarting for each value of ``within``.

    Rows are sorted in parallel and materialized with consecutive IDs within each range partition. Only partition
    statistics are collected, to compute offsets for those IDs. ``within`` is meant for low-cardinality columns;
    use a regular window for many small groups.
    """
    group_cols = [within] if within else []
    indexed = materialize(
        df.orderBy(*group_cols, *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    group_key = F.col(within) if within else F.lit(0)
    partition_stats = (
        indexed.groupBy("_range", group_key.alias("_label"))
        .agg(F.min("_place"), F.count("*"))
        .collect()
    )

    rows_before = 0
    partition_offsets = {}
    group_offsets = {}
    for partition_id, group_value, first_row_id, row_count in sorted(
        partition_stats, key=lambda row: row[2]
    ):
        partition_offsets.setdefault(partition_id, rows_before + 1 - first_row_id)
        group_offsets.setdefault(group_value, rows_before)
        rows_before += row_count

    offsets = [
        partition_offsets.get(i) for i in range(max(partition_offsets, default=0) + 1)
    ]
    row_number = (
        F.col("_place") + typed_literal(offsets, "array<bigint>")[F.col("_range")]
    )
    for group_value, group_offset in group_offsets.items():
        row_number -= F.when(group_key.eqNullSafe(group_value), group_offset).otherwise(
            0
        )
    return indexed.select(*df.columns, row_number.alias(output_col))
