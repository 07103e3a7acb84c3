"""Impute missing AQI values from pollutant concentrations."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.times import utc_day_start
from airshed.learning.linear import fit_linear

# Concentrations, in micrograms per cubic metre, at European Air Quality Index values of 0, 20, 40, 60, 80 and 100.
INDEX_BREAKPOINTS = {
    "pm2_5": (0, 10, 20, 25, 50, 75),
    "pm10": (0, 20, 40, 50, 100, 150),
    "ozone": (0, 50, 100, 130, 240, 380),
    "nitrogen_dioxide": (0, 40, 90, 120, 230, 340),
}
INDEX_STEP = 20


def sub_index(pollutant: str) -> Column:
    """Compute a pollutant's sub-index by linear interpolation between breakpoints, extrapolating past the last."""
    bands = list(pairwise(INDEX_BREAKPOINTS[pollutant]))
    segments = [
        f"{i} + ({pollutant} - {low}) / {high - low}"
        for i, (low, high) in enumerate(bands)
    ]
    cases = " ".join(
        f"WHEN {pollutant} <= {high} THEN {segment}"
        for (_, high), segment in zip(bands, segments)
    )
    return F.expr(f"{INDEX_STEP} * CASE {cases} ELSE {segments[-1]} END")


def impute_missing_aqi(history_df: DataFrame, test_from: date) -> DataFrame:
    """Estimate the AQI for hours where it is missing and, for evaluation, all hours from ``test_from`` onwards.

    The AQI is the maximum pollutant sub-index, but sources first average particulate matter over a day. The
    estimate therefore regresses earlier AQI values on the maximum hourly sub-index and the four pollutants.
    """
    pollutants = list(INDEX_BREAKPOINTS)
    hourly_df = history_df.dropna(subset=pollutants).withColumn(
        "worst_index", F.greatest(*map(sub_index, pollutants))
    )
    is_training = (F.col("observed_at") < utc_day_start(test_from)) & F.col(
        "european_aqi"
    ).isNotNull()

    estimate = F.lit(None).cast("double")
    if model := fit_linear(
        hourly_df.filter(is_training), ["worst_index", *pollutants], "european_aqi"
    ):
        estimate = F.greatest(model.predict(), F.lit(0.0))
    return hourly_df.filter(~is_training).select(
        "city", "observed_at", "european_aqi", estimate.alias("estimated_aqi")
    )
