"""Data profiling, gap detection and interpolation for the hourly history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.stats import percent
from airshed.functions.times import HOUR, add_seconds, seconds_between, utc_day
from airshed.operators.ranking import add_row_numbers
from airshed.operators.timeline import (
    get_coverage_spans,
    with_lookback_columns,
    with_next_timestamp,
)
from airshed.schemas import REQUIRED_COLUMNS


def profile_history(history: DataFrame) -> DataFrame:
    """Return a one-row validation profile: counts, time range, null keys, AQI coverage and value ranges."""
    range_aggs = (
        agg_fn(measure).alias(f"{prefix}_{measure}")
        for measure in ("european_aqi", "pm2_5", "temperature_2m")
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    )
    return history.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("city").alias("city_count"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
        sum(F.count_if(F.isnull(name)) for name in REQUIRED_COLUMNS).alias("key_nulls"),
        percent(F.count("european_aqi"), F.count("*")).alias("aqi_present_pct"),
        *range_aggs,
    )


def rows_per_city(history: DataFrame) -> DataFrame:
    return history.groupBy("city").agg(F.count("*").alias("row_count"))


def get_month_order(history: DataFrame) -> DataFrame:
    """Return month names in order of first occurrence, for chart axes that start mid-year."""
    first_per_month = history.groupBy(F.month(utc_day("observed_at"))).agg(
        F.min("observed_at").alias("first")
    )
    sorted_months = first_per_month.agg(
        F.sort_array(F.collect_list("first")).alias("firsts")
    )  # At most 12 elements.
    return sorted_months.select(
        F.posexplode("firsts").alias("index", "first_observed_at")
    ).select(
        F.monthname(utc_day("first_observed_at")).alias("month_name"),
        "first_observed_at",
        (F.col("index") + 1).alias("position"),
    )


def filter_domains(
    history: DataFrame, countries: Sequence[str] | None = None
) -> DataFrame:
    """Return the dashboard filter options, numbered by ascending ``value`` within each ``domain``.

    A single scan yields all countries, the cities in the selected ``countries``, and the first and last day.
    """
    is_selected = (
        F.lit(True)
        if countries is None
        else F.col("country_name").isin(list(countries))
    )
    date_ranges = history.groupBy(
        F.col("country_name").alias("country"),
        F.when(is_selected, F.col("city")).alias("city"),
    ).agg(
        utc_day(F.min("observed_at")).cast("string").alias("first_day"),
        utc_day(F.max("observed_at")).cast("string").alias("last_day"),
    )
    option_key = F.when(F.col("domain").isin("country", "city"), F.col("value")).alias(
        "name"
    )
    option_value = F.when(F.col("domain") == "last_day", F.max("value")).otherwise(
        F.min("value")
    )
    options = (
        date_ranges.unpivot([], None, "domain", "value")
        .groupBy("domain", option_key)
        .agg(option_value.alias("value"))
    )
    return add_row_numbers(options.drop("name").dropna(), ["value"], within="domain")


def find_history_gaps(history: DataFrame) -> DataFrame:
    """Find runs of missing hourly rows between each city's first and last observation."""
    spans = with_next_timestamp(get_coverage_spans(history), "started_at", "resumed_at")
    return spans.select(
        "city",
        add_seconds("ended_at", HOUR).alias("gap_start"),
        add_seconds("resumed_at", -HOUR).alias("gap_end"),
        (F.floor(seconds_between("ended_at", "resumed_at") / HOUR) - 1).alias(
            "missing_hours"
        ),
    ).filter(F.col("missing_hours") > 0)


def fill_short_gaps(
    history: DataFrame, measure: str = "pm2_5", max_hours: int = 3
) -> DataFrame:
    """Linearly interpolate a measure across gaps of up to ``max_hours`` and return only the filled hours.

    ``row_existed`` distinguishes an existing row with a null value from a missing row.
    """
    lookback_s = (max_hours + 1) * HOUR
    has_value = F.col(measure).isNotNull()

    def build_lookback_columns(window):
        preceding_frame = window.rangeBetween(-lookback_s, -1)
        return {
            "previous": F.max(F.when(has_value, F.struct("observed_at", measure))).over(
                preceding_frame
            ),
            "empty_rows": F.collect_list(F.when(~has_value, F.col("observed_at"))).over(
                preceding_frame
            ),
        }

    gap_hours = (
        with_lookback_columns(
            history.select("city", "observed_at", measure),
            lookback_s,
            build_lookback_columns,
        )
        .withColumn(
            "steps",
            F.floor(seconds_between("previous.observed_at", "observed_at") / HOUR),
        )
        .filter(has_value & (F.col("steps") > 1))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.col("steps") - 1)))
    )
    gap_timestamp = add_seconds("previous.observed_at", F.col("step") * HOUR)
    previous_value = F.col("previous")[measure]
    return gap_hours.select(
        "city",
        gap_timestamp.alias("observed_at"),
        (
            previous_value
            + (F.col(measure) - previous_value) * F.col("step") / F.col("steps")
        ).alias(measure),
        F.array_contains("empty_rows", gap_timestamp).alias("row_existed"),
    )
