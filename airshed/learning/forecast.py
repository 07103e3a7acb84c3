"""Next-day PM2.5 forecasting using only the data available at midnight."""

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from airshed.analytics.guidelines import compute_daily_pm25_means
from airshed.functions.times import DAY, hour_of_day
from airshed.learning.linear import fit_linear
from airshed.operators.timeline import with_lookback_columns
from airshed.session import materialize

# Window length for each city's rolling average.
TRAILING_WINDOW_DAYS = 28

# Time constant of the evening-weighted mean: weights decay by a factor of e per this many hours before midnight.
EVENING_DECAY_HOURS = 3.0

_FEATURES = ("dust", "dust_rising", "dust_unusual", "wind_rising", "wind_unusual")


def _build_lag_features(history_df: DataFrame) -> DataFrame:
    """Build log-scale lag features for each valid day whose previous day is also valid."""
    weight = F.exp(hour_of_day("observed_at") / EVENING_DECAY_HOURS)
    aggregates = {}
    for name, measure in (("dust", "pm2_5"), ("wind", "wind_speed_10m")):
        log_value = F.when(
            F.col(measure).isNotNull(), F.log1p(F.greatest(measure, F.lit(0.0)))
        )
        evening_mean = F.try_divide(
            F.sum(log_value * weight), F.sum(F.when(log_value.isNotNull(), weight))
        )
        aggregates |= {
            name: F.avg(log_value),
            f"{name}_rising": evening_mean - F.avg(log_value),
        }
    daily_df = (
        compute_daily_pm25_means(history_df, **aggregates)
        .filter(F.col("level").isNotNull())
        .withColumn(
            "observed_at", F.timestamp_seconds(F.unix_date("day").cast("long") * DAY)
        )
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        def lag(name: str) -> Column:
            return F.lag(name).over(window)

        trailing_window = window.rangeBetween(-TRAILING_WINDOW_DAYS * DAY, -DAY)
        lag_columns = {
            "day_before": lag("day"),
            "baseline": lag("level"),
            "dust": lag("dust"),
        }
        for name in ("dust", "wind"):
            lag_columns[f"{name}_rising"] = lag(f"{name}_rising")
            lag_columns[f"{name}_unusual"] = lag(name) - F.avg(name).over(
                trailing_window
            )
        return lag_columns

    return (
        with_lookback_columns(
            daily_df, TRAILING_WINDOW_DAYS * DAY, build_lag_columns, block_s=365 * DAY
        )
        .filter(F.date_add("day_before", 1) == F.col("day"))
        .select("city", "day", F.col("level").alias("actual"), "baseline", *_FEATURES)
        .fillna(0.0, subset=list(_FEATURES))
    )


def forecast_next_day_pm25(
    history_df: DataFrame, test_from: date, max_log_change: float = 3.0
) -> DataFrame:
    """Forecast each city's daily PM2.5 from ``test_from`` onwards, alongside a previous-day persistence baseline.

    A single global model, trained on earlier days, predicts the change from the previous day's log-scale mean,
    which is robust to isolated spikes. It captures evening momentum, mean reversion and dispersion by
    increasing wind. It has no city-specific parameters, so it also applies to unseen cities. The predicted
    log change is clipped to ``max_log_change`` in either direction.
    """
    features_df = materialize(_build_lag_features(history_df))
    log_change = F.log1p(F.greatest("actual", F.lit(0.0))) - F.col("dust")
    train_df = features_df.filter(F.col("day") < test_from).withColumn(
        "change", log_change
    )

    forecast = F.col("baseline")
    if model := fit_linear(train_df, _FEATURES, "change", ridge=10):
        # Log-normal bias correction: adding half the residual variance converts the median to the mean.
        predicted_change = model.predict() + model.residual_variance / 2
        forecast = F.expm1(
            F.col("dust")
            + F.greatest(
                F.least(predicted_change, F.lit(max_log_change)), F.lit(-max_log_change)
            )
        )
    test_df = features_df.filter(F.col("day") >= test_from)
    return test_df.select(
        "city",
        "day",
        "actual",
        "baseline",
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
    )


def compute_forecast_errors(forecasts_df: DataFrame, *keys: str) -> DataFrame:
    """Return the forecast count and the RMSE of the forecast and baseline, overall or grouped by ``keys``."""

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual")) ** 2)).alias(
            f"{prediction_col}_rmse"
        )

    return forecasts_df.groupBy(*keys).agg(
        F.count("*").alias("forecasts"), rmse("forecast"), rmse("baseline")
    )
