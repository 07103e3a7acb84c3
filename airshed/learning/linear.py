"""A linear model fitted in a single aggregation and applied as a plain column expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    slopes: dict[str, float]
    residual_variance: float

    def predict(self) -> Column:
        return sum(
            (F.col(name) * slope for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str, ridge: float = 0.0
) -> LinearModel | None:
    """Fit a least-squares model, or return ``None`` if ``df`` is empty. Expects input without nulls.

    Only the sums of products are collected to the driver. ``ridge`` is the L2 penalty on the slopes, expressed
    as an equivalent row count, so it stabilises fits on small samples and is negligible on large ones.
    """
    terms = ["1D", *(f"double(`{name}`)" for name in (*features, target))]
    upper_indices = np.triu_indices(len(terms))
    count, *sums = df.selectExpr(
        *(f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_indices))
    ).first()
    if not count:
        return None
    moments = np.empty((len(terms), len(terms)))
    moments[upper_indices] = moments.T[upper_indices] = np.array([count, *sums]) / count

    xtx, xty = moments[:-1, :-1], moments[:-1, -1]
    variances = np.diag(xtx) - xtx[0] ** 2
    weights = np.linalg.lstsq(
        xtx + np.diag(variances) * ridge / count, xty, rcond=1e-12
    )[0]
    residual_variance = moments[-1, -1] - 2 * weights @ xty + weights @ xtx @ weights
    intercept, *slopes = weights.tolist()
    return LinearModel(
        intercept, dict(zip(features, slopes)), max(float(residual_variance), 0.0)
    )
