"""Queries that fit statistical and machine learning models to the hourly history."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airshed.learning import (
    exceedance,
    forecast,
    imputation,
    rhythms,
    robust,
    seasons,
    weather_effects,
)
from airshed.queries.dashboard import daily_wind_pm25
from airshed.sources.tables import read_table

log = logging.getLogger(__name__)

# Train/test split: predictive models train on the days before this date and are tested on the rest.
TEST_FROM = date(2026, 3, 1)


def robust_wind_pm25_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress PM2.5 on wind speed with Huber loss to limit the influence of spikes and smog days."""
    return robust.fit_robust_wind_pm25(daily_wind_pm25(spark, data_dir))


def season_adjusted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonally adjusted PM2.5 levels, comparable across cities whose histories cover different months."""
    return seasons.compute_seasonally_adjusted_levels(
        read_table(spark, data_dir, "hourly_history")
    )


def pm25_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress hourly PM2.5 on wind, temperature, humidity and rain for each country."""
    return weather_effects.pm25_weather_regression(
        read_table(spark, data_dir, "hourly_history")
    )


def weather_normalised_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each city's monthly PM2.5 to its typical weather to separate real change from weather effects."""
    return weather_effects.compute_weather_normalised_pm25(
        read_table(spark, data_dir, "hourly_history")
    )


def next_day_pm25_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day PM2.5 for the test period and log the model and baseline errors."""
    forecasts = forecast.forecast_next_day_pm25(
        read_table(spark, data_dir, "hourly_history"), TEST_FROM
    )
    log.info(
        "forecast errors: %s",
        forecast.compute_forecast_errors(forecasts).first().asDict(),
    )
    return forecasts


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and persistence baseline errors per city to show where the model is reliable."""
    forecasts = forecast.forecast_next_day_pm25(
        read_table(spark, data_dir, "hourly_history"), TEST_FROM
    )
    return forecast.compute_forecast_errors(forecasts, "city")


def exceedance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of exceeding the PM2.5 guideline for each test hour from weather features."""
    return exceedance.predict_exceedance(
        read_table(spark, data_dir, "hourly_history"), TEST_FROM
    )


def impute_missing_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AQI from pollutant concentrations for rows with a missing AQI and for the test set."""
    return imputation.impute_missing_aqi(
        read_table(spark, data_dir, "hourly_history"), TEST_FROM
    )


def city_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters by the shape of their diurnal PM2.5 profile."""
    return rhythms.cluster_diurnal_profiles(
        read_table(spark, data_dir, "hourly_history")
    )
