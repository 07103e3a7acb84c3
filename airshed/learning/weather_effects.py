"""Regression of PM2.5 on weather variables, and weather normalisation of PM2.5."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.stats import covariance_matrix, least_squares
from airshed.functions.times import month_start

# Maps each regression coefficient name to its weather feature column.
COEFFICIENTS = {
    "b_wind": "wind_speed_10m",
    "b_temperature": "temperature_2m",
    "b_humidity": "relative_humidity_2m",
    "b_precipitation": "precipitation",
}
_VARIABLES = (*COEFFICIENTS.values(), "pm2_5")
_NUM_FEATURES = len(COEFFICIENTS)


def _compute_moments(
    hourly_df: DataFrame, keys: list[Column | str], *aggregates: Column
) -> DataFrame:
    return hourly_df.groupBy(*keys).agg(
        F.count("*").alias("hours"),
        F.array(*map(F.avg, _VARIABLES)).alias("means"),
        covariance_matrix(_VARIABLES).alias("covariances"),
        *aggregates,
    )


def pm25_weather_regression(history_df: DataFrame, min_hours: int = 30) -> DataFrame:
    """Fit a per-country ordinary least squares regression of hourly PM2.5 on four unscaled weather features.

    Coefficients are null if there are fewer than ``min_hours`` rows or no unique solution, e.g. if it never rains.
    """
    moments_df = _compute_moments(
        history_df.dropna(subset=list(_VARIABLES)), ["country"]
    )
    solution = F.when(
        F.col("hours") >= min_hours, least_squares("covariances", _NUM_FEATURES)
    )
    fit, means = F.col("fit"), F.col("means")
    return moments_df.withColumn("fit", solution).select(
        "country",
        "hours",
        (
            means[_NUM_FEATURES] - sum(fit[i] * means[i] for i in range(_NUM_FEATURES))
        ).alias("intercept"),
        *(fit[i].alias(name) for i, name in enumerate(COEFFICIENTS)),
        F.sqrt(F.abs(fit[_NUM_FEATURES])).alias("rmse"),
    )


def compute_weather_normalised_pm25(
    history_df: DataFrame, shrinkage_hours: int = 72
) -> DataFrame:
    """Return each city's monthly PM2.5, both raw and normalised to that city's average weather.

    Weather effects are assumed multiplicative, so log PM2.5 is regressed on the weather features per city.
    Slopes are estimated from within-month variation only, so a real month-to-month change is not attributed
    to weather. They are shrunk towards zero as if ``shrinkage_hours`` additional hours had shown no effect.
    Rows missing any of the variables are dropped.
    """

    def log_transform(column: str) -> Column:
        return F.log1p(F.greatest(column, F.lit(0.0)))

    log_columns = {
        name: log_transform(name)
        for name in ("wind_speed_10m", "precipitation", "pm2_5")
    }
    hourly_df = history_df.dropna(subset=list(_VARIABLES)).withColumns(
        log_columns | {"measured": F.col("pm2_5")}
    )
    monthly_df = _compute_moments(
        hourly_df,
        ["city", month_start("observed_at").alias("month_start")],
        F.avg("measured").alias("raw_pm2_5"),
    )

    def weighted_city_sum(value: Column) -> Column:
        return F.sum(F.col("hours") * value).over(Window.partitionBy("city"))

    total_hours = weighted_city_sum(F.lit(1))

    def pooled_scatter(i: int, j: int) -> Column:
        scatter = weighted_city_sum(F.expr(f"covariances[{min(i, j)}][{max(i, j)}]"))
        if i != j:
            return scatter
        # A zero-variance feature gets a pivot of one, which gives it a slope of zero.
        return F.when(
            scatter > 0, scatter * (1 + shrinkage_hours / total_hours)
        ).otherwise(1.0)

    indices = range(len(_VARIABLES))
    anomalies = (
        F.col("means")[i] - weighted_city_sum(F.col("means")[i]) / total_hours
        for i in range(_NUM_FEATURES)
    )
    fitted_df = monthly_df.withColumns(
        {
            "pooled": F.array(
                *(F.array(*(pooled_scatter(i, j) for j in indices)) for i in indices)
            ),
            "unusual": F.array(*anomalies),
        }
    ).withColumn("fit", least_squares("pooled", _NUM_FEATURES))
    weather_factor = F.exp(
        sum(F.col("fit")[i] * F.col("unusual")[i] for i in range(_NUM_FEATURES))
    )
    return fitted_df.select(
        "city",
        "month_start",
        "hours",
        "raw_pm2_5",
        weather_factor.alias("weather_factor"),
        F.greatest((F.col("raw_pm2_5") + 1) / weather_factor - 1, F.lit(0.0)).alias(
            "normalised_pm2_5"
        ),
    )
