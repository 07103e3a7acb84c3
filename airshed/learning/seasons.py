"""Seasonal adjustment of per-city PM2.5 levels using city and month fixed effects."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.times import utc_day
from airshed.session import materialize

MONTHS = 12


def _solve_month_effects(
    adjacency: np.ndarray, residual_sums: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm solution of the normal equations, whose matrix is the Laplacian of ``adjacency``."""
    adjacency = adjacency - np.diag(np.diag(adjacency))
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    # Effects are identified only up to a constant per connected component of months. Adding the component mask
    # makes the matrix nonsingular and each component's effects sum to zero, without estimating a numerical rank.
    same_component = np.linalg.matrix_power(
        (adjacency > 0) | np.eye(MONTHS, dtype=bool), MONTHS
    )
    return np.linalg.solve(
        laplacian + same_component * (1 + same_component @ np.diag(laplacian)),
        residual_sums,
    )


def compute_seasonally_adjusted_levels(history_df: DataFrame) -> DataFrame:
    """Fit PM2.5 as a city level plus a month effect shared by all cities, and return the city levels.

    Given the month effects, each level is a simple mean. Substituting it leaves twelve equations whose terms
    Spark aggregates in one pass, so the solution is exact and needs no iteration for any number of cities.
    """
    month = (F.month(utc_day("observed_at")) - 1).alias("month")
    monthly_df = (
        history_df.filter(F.col("pm2_5").isNotNull())
        .groupBy("city", month)
        .agg(F.count("*").alias("hours"), F.sum("pm2_5").alias("total"))
    )

    def sum_by_month(column: str):
        return F.expr(
            "array("
            + ", ".join(f"sum(IF(month = {m}, {column}, 0))" for m in range(MONTHS))
            + ")"
        )

    city_stats_df = materialize(
        monthly_df.groupBy("city").agg(
            F.sum("hours").alias("hours"),
            (F.sum("total") / F.sum("hours")).alias("raw_mean"),
            sum_by_month("hours").alias("counts"),
            sum_by_month("total").alias("totals"),
        )
    )

    count, counts = F.col("count"), F.col("counts")
    equations_df = (
        city_stats_df.select("*", F.posexplode("counts").alias("month", "count"))
        .groupBy("month")
        .agg(
            F.array(
                *(
                    F.sum(count / F.col("hours") * counts[other_month])
                    for other_month in range(MONTHS)
                )
            ),
            F.sum(F.col("totals")[F.col("month")] - count * F.col("raw_mean")),
        )
    )
    adjacency = np.zeros((MONTHS, MONTHS))
    residual_sums = np.zeros(MONTHS)
    for month_idx, adjacency_row, residual_sum in equations_df.collect():
        adjacency[month_idx], residual_sums[month_idx] = adjacency_row, residual_sum

    seasonal_sum = sum(
        counts[m] * effect
        for m, effect in enumerate(
            _solve_month_effects(adjacency, residual_sums).tolist()
        )
    )
    adjusted_mean = F.col("raw_mean") - seasonal_sum / F.col("hours")
    return city_stats_df.select(
        "city", "hours", "raw_mean", adjusted_mean.alias("adjusted_mean")
    )
