"""Correlation and least squares as aggregate expressions, for fitting any number of groups in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A feature is collinear if the other features leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-10


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return F.try_divide(numerator * 100.0, denominator)


def is_non_constant(measure: Column | str) -> Column:
    """Return whether a group has multiple distinct values. Unlike variance, min and max have no rounding error."""
    return F.min(measure) < F.max(measure)


def correlation(x: str, y: str) -> Column:
    """Return a group's Pearson correlation, or null if either column is constant. Expects non-null pairs."""
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def covariance_matrix(columns: Sequence[str]) -> Column:
    """Return a group's covariance matrix as an array of rows. Expects input without nulls."""

    def covariance_sql(i: int, j: int) -> str:
        a, b = columns[min(i, j)], columns[max(i, j)]
        return f"IF(min(`{a}`) < max(`{a}`) AND min(`{b}`) < max(`{b}`), covar_pop(`{a}`, `{b}`), 0D)"

    indices = range(len(columns))
    rows = (
        "array(" + ", ".join(covariance_sql(i, j) for j in indices) + ")"
        for i in indices
    )
    return F.expr("array(" + ", ".join(rows) + ")")


def least_squares(covariance_col: str, num_features: int) -> Column:
    """Regress the last variable of a covariance matrix on the others using Gauss-Jordan elimination.

    Return an array of the coefficients followed by the residual variance, or null if there is no
    unique solution.
    """
    cov_matrix = F.col(covariance_col).cast("array<array<double>>")

    def eliminate(matrix: Column, k: Column) -> Column:
        pivot = matrix[k][k]

        def reduce_row(row: Column, i: Column) -> Column:
            return F.zip_with(
                row,
                matrix[k],
                lambda a_ij, a_kj: F.when(i == k, a_ij / pivot).otherwise(
                    a_ij - row[k] * a_kj / pivot
                ),
            )

        return F.when(
            pivot > COLLINEARITY_TOLERANCE * cov_matrix[k][k],
            F.transform(matrix, reduce_row),
        )

    reduced_matrix = F.aggregate(
        F.sequence(F.lit(0), F.lit(num_features - 1)), cov_matrix, eliminate
    )
    return F.transform(reduced_matrix, lambda row: row[num_features])
