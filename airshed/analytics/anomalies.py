"""Detection of stuck values and outliers that indicate a faulty data source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.times import HOUR, add_seconds, month_start, seconds_between
from airshed.operators.timeline import (
    instants_to_spans,
    find_spells,
    with_lookback_columns,
)

# Measures that do not stay constant for long when the source is healthy.
STUCK_CHECK_MEASURES = ("temperature_2m", "pm2_5", "pm10", "nitrogen_dioxide")

# Scale factor and standard threshold for the modified z-score (Iglewicz and Hoaglin).
MAD_TO_SIGMA = 0.6745
OUTLIER_Z_THRESHOLD = 3.5


def stuck_values(
    history: DataFrame,
    measures: Sequence[str] = STUCK_CHECK_MEASURES,
    min_hours: int = 6,
) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours in which a measure is exactly constant.

    A single window shared by all measures flags the hours that complete such a run. Only the flagged
    values are kept after unpivoting and merged into runs.
    """
    if min_hours < 2:
        raise ValueError("a value needs at least two hours to be stuck")
    lookback_hours = min_hours - 1

    def build_stuck_columns(window):
        is_contiguous = (
            seconds_between(
                F.lag("observed_at", lookback_hours).over(window), "observed_at"
            )
            == lookback_hours * HOUR
        )
        stuck_cols = {}
        for measure in measures:
            is_stuck = is_contiguous
            for offset in range(1, min_hours):
                is_stuck &= F.lag(measure, offset).over(window) == F.col(measure)
            stuck_cols[measure] = F.when(is_stuck, F.col(measure).cast("double"))
        return stuck_cols

    flagged = with_lookback_columns(
        history.select("city", "observed_at", *measures),
        lookback_hours * HOUR,
        build_stuck_columns,
    )
    stuck_hours = flagged.unpivot(
        ["city", "observed_at"], list(measures), "measure", "value"
    ).dropna()
    return find_spells(
        instants_to_spans(stuck_hours), ["city", "measure"], HOUR, value=F.max
    ).select(
        "city",
        "measure",
        add_seconds("started_at", -lookback_hours * HOUR).alias("started_at"),
        "ended_at",
        (F.floor(seconds_between("started_at", "ended_at") / HOUR) + min_hours).alias(
            "hours"
        ),
        "value",
    )


def pm25_outliers(
    history: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Find hourly PM2.5 outliers per city and month, scored using the median absolute deviation ``mad``.

    A city-month has at most 744 hours, so exact medians are cheap, and both medians share one shuffle.
    """
    city_month_window = Window.partitionBy("month", "city")
    deviation = F.col("pm2_5") - F.col("median")
    return (
        history.filter(F.col("pm2_5").isNotNull())
        .select(
            "city", "observed_at", "pm2_5", month_start("observed_at").alias("month")
        )
        .withColumn("median", F.median("pm2_5").over(city_month_window))
        .withColumn("mad", F.median(F.abs(deviation)).over(city_month_window))
        .withColumn("score", F.try_divide(MAD_TO_SIGMA * deviation, "mad"))
        .filter(F.abs("score") > z_threshold)
        .drop("month")
    )
