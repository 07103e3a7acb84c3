"""Predict the hourly probability of exceeding the PM2.5 guideline without using air-quality features."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.bands import PM25_DAILY_LIMIT, exceeds_limit
from airshed.functions.times import hour_of_day, utc_day_start
from airshed.session import cached

# Training inputs are rounded to a multiple of their bin width. The bins are too narrow to noticeably affect the fit.
FEATURE_BIN_WIDTHS = {
    "wind": 0.2,
    "temperature": 2.0,
    "humidity": 10.0,
    "wet": 1.0,
    "size": 1.0,
    "solar_hour": 1.0,
}


def _input_columns() -> dict[str, Column]:
    return {
        "wind": F.log1p("wind_speed_10m"),
        "temperature": F.col("temperature_2m"),
        "humidity": F.col("relative_humidity_2m").cast("double"),
        "wet": (F.col("precipitation") > 0).cast("double"),
        "size": F.log1p("population"),
        "solar_hour": F.pmod(
            hour_of_day("observed_at") + F.col("longitude") / 15, F.lit(24)
        ),
    }


def _feature_columns() -> list[Column]:
    # Cyclical encoding: the 24-hour harmonic captures evening heating and the 12-hour harmonic captures rush hours.
    harmonics = [
        trig(F.col("solar_hour") * (freq * math.pi / 12))
        for freq in (1, 2)
        for trig in (F.sin, F.cos)
    ]
    return [
        F.col(name) for name in FEATURE_BIN_WIDTHS if name != "solar_hour"
    ] + harmonics


def _fit_logistic_regression(bins_df: DataFrame) -> Column:
    """Fit ``label`` weighted by ``count`` and return a probability expression. Null features are mean-imputed."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("count")) / F.sum(
            F.when(value.isNotNull(), F.col("count"))
        )

    positive_rate, *means = bins_df.agg(
        *map(weighted_mean, [F.col("label"), *_feature_columns()])
    ).first()
    if positive_rate in (None, 0, 1):
        return F.lit(0.5 if positive_rate is None else positive_rate)
    features = [
        F.coalesce(feature, F.lit(mean or 0.0))
        for feature, mean in zip(_feature_columns(), means)
    ]
    train_df = bins_df.withColumn("features", array_to_vector(F.array(*features)))
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(train_df)
    terms = (
        feature * weight
        for feature, weight in zip(features, model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def predict_exceedance(
    history_df: DataFrame,
    test_from: date,
    bin_widths: Mapping[str, float] = FEATURE_BIN_WIDTHS,
) -> DataFrame:
    """Score every measured hour from ``test_from`` onwards with a logistic regression trained on earlier hours.

    The features are weather, solar time and population, so the model also applies to locations without
    air-quality data. Training rows are binned and counted once, and the solver iterates over the bins, whose
    number depends on the feature ranges rather than the length of the history. ``bin_widths`` overrides
    the default bin width for any input.
    """
    measured_df = history_df.filter(F.col("pm2_5").isNotNull())
    hourly_df = measured_df.withColumns(
        _input_columns() | {"exceeded": exceeds_limit("pm2_5", PM25_DAILY_LIMIT)}
    )
    is_training = F.col("observed_at") < utc_day_start(test_from)
    bin_cols = (
        (F.rint(F.col(name) / width) * width).alias(name)
        for name, width in {**FEATURE_BIN_WIDTHS, **bin_widths}.items()
    )
    with cached(
        hourly_df.filter(is_training)
        .groupBy(*bin_cols, F.col("exceeded").cast("int").alias("label"))
        .count()
    ) as bins_df:
        probability = _fit_logistic_regression(bins_df).alias("probability")
    return hourly_df.filter(~is_training).select(
        "city", "observed_at", "exceeded", probability
    )
