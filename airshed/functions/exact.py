"""Rounded means and ratios that do not depend on row order or partitioning.

Floating-point sums vary slightly between runs, which is enough to change a published value that falls
on a rounding tie. This module treats each double as its printed decimal value, sums exactly, and
rounds using integer division.

A *total* is a partial aggregate struct that can be stored and merged with other totals later.
"""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitude limit that keeps a mean, expressed in units of 0.005, from overflowing a 64-bit integer.
MAX_MEASURE = 1e16


class RoundingMode(Enum):
    """Tie-breaking rule for rounding."""

    AWAY_FROM_ZERO = "away from zero"
    TO_EVEN = "to even"


def to_exact_total(column: str) -> Column:
    """Convert a nullable value to a total struct.

    Nearly all measures have at most two decimal places and are summed as integer ``hundredths``, which is
    several times faster than decimal arithmetic. Other values are summed as decimals in ``rest``.
    Out-of-range values, such as infinity, raise an error.
    """
    value = f"CAST(`{column}` AS DOUBLE)"
    fits_hundredths = f"abs({value}) < 1e4 AND rint({value} * 100) / 100 = {value}"
    validated = f"IF(abs({value}) < {MAX_MEASURE}, {value}, raise_error('too large to add exactly: ' || {value}))"
    return F.expr(
        f"""named_struct(
        'count', IF({value} IS NULL, 0L, 1L),
        'hundredths', IF({fits_hundredths}, CAST(rint({value} * 100) AS BIGINT), 0L),
        'rest', IF(NOT ({fits_hundredths}), CAST({validated} AS DECIMAL(38, 18)), NULL))"""
    )


def add_up(total: str) -> Column:
    """Aggregate a column of total structs by summing each field."""
    fields = ("count", "hundredths", "rest")
    return F.expr(
        "struct("
        + ", ".join(f"sum(`{total}`.{field}) AS {field}" for field in fields)
        + ")"
    )


def _rounded_quotient_sql(
    numerator: str, denominator: str, scale: int, mode: RoundingMode
) -> str:
    # Truncate the quotient towards zero in half-units of the last decimal place. An odd count means the
    # value is at or past the midpoint, and only the remainder can identify an exact tie.
    half_unit = f"(CAST({denominator} AS DECIMAL(18, 0)) * 5e-{scale + 1}BD)"
    truncated = f"(({numerator}) DIV {half_unit})"
    increment = f"{truncated} % 2"
    if mode is RoundingMode.TO_EVEN:
        increment = (
            f"IF(({numerator}) % {half_unit} = 0, {truncated} % 4 DIV 3, {increment})"
        )
    return f"CAST(({truncated} DIV 2 + {increment}) * 1e-{scale}BD AS DOUBLE)"


def rounded_quotient(
    numerator: str, denominator: str, scale: int, mode: RoundingMode
) -> Column:
    """Round the exact quotient of two SQL expressions. The denominator must be a positive integer."""
    return F.expr(_rounded_quotient_sql(numerator, denominator, scale, mode))


def rounded_mean(total: str, scale: int, mode: RoundingMode) -> Column:
    """Return the rounded mean of a total struct, or null if its count is zero."""
    count = f"`{total}`.count"
    # Adding two DECIMAL(38, 18) values would reduce the scale by one, so cast both operands to precision 37.
    exact_sum = (
        f"(CAST(`{total}`.hundredths * 0.01 AS DECIMAL(37, 18))"
        f" + CAST(coalesce(`{total}`.rest, 0) AS DECIMAL(37, 18)))"
    )
    return F.expr(
        f"CASE WHEN {count} > 0 THEN {_rounded_quotient_sql(exact_sum, count, scale, mode)} END"
    )
