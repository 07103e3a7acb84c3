"""Outlier-robust Huber regression of PM2.5 on wind speed."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed import schemas
from airshed.analytics.trend import fit_line
from airshed.session import materialize, create_local_df

# The loss is quadratic for residuals up to this threshold, in micrograms per cubic metre, and linear beyond it.
HUBER_DELTA = 5.0
GRADIENT_TOLERANCE = 1e-10
MAX_ITERATIONS = 500

_RESULT_SCHEMA = schemas.struct(
    pairs=schemas.LONG,
    slope=schemas.DOUBLE,
    intercept=schemas.DOUBLE,
    mean_loss=schemas.DOUBLE,
    rounds=schemas.INT,
)


class _LossEvaluation(NamedTuple):
    """Coefficients (intercept, slope) with their mean loss, negative gradient, and inlier and outlier curvature."""

    line: np.ndarray
    loss: float
    downhill: np.ndarray
    near: np.ndarray
    far: np.ndarray


def _evaluate_huber_loss(
    points_df: DataFrame, coefficients: np.ndarray, delta: float
) -> _LossEvaluation:
    intercept, slope = coefficients.tolist()
    residuals_df = points_df.selectExpr(
        "x", f"y - ({intercept!r}D) - ({slope!r}D) * x AS r"
    )
    is_inlier = f"abs(r) <= {delta}D"
    clipped_residual = f"greatest(-{delta}D, least(r, {delta}D))"
    weights = (f"IF({is_inlier}, 1D, 0D)", f"IF({is_inlier}, 0D, {delta}D / abs(r))")
    terms = [
        f"{clipped_residual} * (r - {clipped_residual} / 2)",
        *(f"{clipped_residual} * {power}" for power in ("1", "x")),
        *(
            f"{weight} * {power}"
            for weight in weights
            for power in ("1", "x", "x", "x * x")
        ),
    ]
    means = np.array(
        residuals_df.selectExpr(*(f"avg({term})" for term in terms)).first()
    )
    return _LossEvaluation(
        coefficients, means[0], means[1:3], *means[3:].reshape(2, 2, 2)
    )


def _minimise_huber_loss(
    points_df: DataFrame, initial_guess: np.ndarray, delta: float
) -> tuple[_LossEvaluation, int]:
    """Minimise the Huber loss with damped Newton steps, using one pass over the data per step.

    An undamped step reaches the optimum once the set of inliers is stable. A fully damped step is equivalent
    to iteratively reweighted least squares (IRLS), which never increases the loss.
    """
    best = _evaluate_huber_loss(points_df, initial_guess, delta)
    damping = 0.1
    for iteration in range(1, MAX_ITERATIONS):
        if np.abs(best.downhill).max() <= GRADIENT_TOLERANCE * max(
            1.0, np.abs(best.line).max() / 1e4
        ):
            return best, iteration
        step = np.linalg.lstsq(best.near + damping * best.far, best.downhill)[0]
        candidate = _evaluate_huber_loss(points_df, best.line + step, delta)
        # Allow a small tolerance, since near the optimum the loss changes by less than its floating-point error.
        if candidate.loss <= best.loss * (1 + 1e-13) or damping == 1:
            best = candidate
            damping = max(damping / 30, 1e-12)
        else:
            damping = min(damping * 10, 1)
    raise ArithmeticError(f"the Huber fit did not converge in {MAX_ITERATIONS} passes")


def fit_robust_wind_pm25(pairs_df: DataFrame, delta: float = HUBER_DELTA) -> DataFrame:
    """Fit a Huber regression of ``pm25`` on ``wind`` and return its coefficients, mean loss and iteration count."""
    spark = pairs_df.sparkSession
    pairs_df = materialize(pairs_df.select("wind", "pm25"))
    ols_fit = fit_line(pairs_df).first()
    if ols_fit.slope is None:
        return create_local_df(
            spark, [(ols_fit.pairs, None, None, None, 0)], _RESULT_SCHEMA
        )

    midpoint = (ols_fit.windiest + ols_fit.calmest) / 2
    half_range = (ols_fit.windiest - ols_fit.calmest) / 2
    points_df = pairs_df.select(
        ((F.col("wind") - midpoint) / half_range).alias("x"), F.col("pm25").alias("y")
    )
    initial_guess = np.array(
        [ols_fit.intercept + ols_fit.slope * midpoint, ols_fit.slope * half_range]
    )
    best, iterations = _minimise_huber_loss(points_df, initial_guess, delta)
    slope = best.line[1] / half_range
    return create_local_df(
        spark,
        [
            (
                ols_fit.pairs,
                slope,
                best.line[0] - slope * midpoint,
                best.loss,
                iterations,
            )
        ],
        _RESULT_SCHEMA,
    )
