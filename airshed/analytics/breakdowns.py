"""Pollution breakdowns by location, month, time of day and weather."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.analytics import panels
from airshed.functions.bands import is_unhealthy, temperature_band
from airshed.functions.stats import correlation, percent
from airshed.functions.times import hour_of_day, utc_day

ROLLUP_LEVELS = {
    "all": (),
    "month": ("month_start",),
    "country": ("country_name",),
    "country_month": ("country_name", "month_start"),
    "city": ("country_name", "city"),
    "city_month": ("country_name", "city", "month_start"),
}

# Exclude weather_code because it is categorical.
NUMERIC_WEATHER_MEASURES = tuple(
    name for name in schemas.HOURLY_WEATHER.names if name != "weather_code"
)

# IANA time zone names missing from Java's zone IDs, mapped to their canonical zones.
ZONE_ALIASES = {
    "EST": "America/Panama",
    "MST": "America/Phoenix",
    "HST": "Pacific/Honolulu",
    "ROC": "Asia/Taipei",
}

WIND_BIN_WIDTH_KMH = 5


def aggregate_by_levels(
    df: DataFrame, levels: dict[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate over named grouping sets. ``level`` distinguishes totals from groups with a null key."""
    keys = max(levels.values(), key=len)
    level_col = F.lit(None)
    for level, level_keys in levels.items():
        grouping_id = sum(
            2**bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        )
        level_col = F.when(F.grouping_id() == grouping_id, level).otherwise(level_col)
    totals = df.groupingSets(list(levels.values()), *keys).agg(
        *aggregates, level_col.alias("level")
    )
    return totals.select("level", *totals.columns[:-1])


def kpi_rollup(history: DataFrame) -> DataFrame:
    """Compute KPIs by country, city and month, including totals, from city-month partial aggregates."""
    partials = panels.to_partial_aggregates(history, ["european_aqi"])
    monthly_partials = panels.merge_partial_aggregates(
        partials, "country_name", "city", F.trunc("day", "month").alias("month_start")
    )
    return aggregate_by_levels(
        monthly_partials,
        ROLLUP_LEVELS,
        *panels.kpi_aggregates(cities=F.count_distinct("city")),
    )


def _timezone_or_utc(spark: SparkSession) -> Column:
    zone_ids = spark._jvm.java.lang.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zone_ids_sql = ", ".join(
        f"'{zone_id}'"
        for zone_id in sorted(zone_ids)
        if not zone_id.startswith("SystemV/")
    )
    zone_col = F.when(F.expr(f"timezone IN ({zone_ids_sql})"), F.col("timezone"))
    for alias, canonical_zone in ZONE_ALIASES.items():
        zone_col = zone_col.when(F.col("timezone") == alias, canonical_zone)
    return zone_col.otherwise("UTC")


def compute_local_time_profile(history: DataFrame) -> DataFrame:
    """Average pollution by city, workday or weekend, and local hour. Unknown time zones default to UTC."""
    localized = history.withColumn(
        "clock",
        F.from_utc_timestamp("observed_at", _timezone_or_utc(history.sparkSession)),
    )
    day_type = F.when(F.weekday(utc_day("clock")) >= 5, "weekend").otherwise("workday")
    return localized.groupBy(
        "city", day_type.alias("day_type"), hour_of_day("clock").alias("local_hour")
    ).agg(
        F.count("*").alias("hours"),
        *(F.avg(name).alias(f"avg_{name}") for name in ("pm2_5", "nitrogen_dioxide")),
    )


def pollution_by_weather(history: DataFrame) -> DataFrame:
    """Aggregate pollution by temperature band, wind speed bin and rain. Nulls form their own groups."""
    return history.groupBy(
        temperature_band(missing=None).alias("temperature_band"),
        (
            F.floor(F.col("wind_speed_10m") / WIND_BIN_WIDTH_KMH) * WIND_BIN_WIDTH_KMH
        ).alias("wind_from"),
        (F.col("precipitation") > 0).alias("wet"),
    ).agg(
        F.count("*").alias("hours"),
        *(F.avg(name).alias(f"avg_{name}") for name in ("pm2_5", "ozone")),
        percent(F.count_if(is_unhealthy()), F.count("*")).alias("unhealthy_pct"),
    )


def measure_correlations(history: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Correlate each numeric weather measure with each air measure per country, using hours that have both."""
    weather_measures = NUMERIC_WEATHER_MEASURES
    air_measures = schemas.HOURLY_AIR.names

    def explode_measures(names: Sequence[str]) -> Column:
        return F.posexplode(F.array(*(F.col(name).cast("double") for name in names)))

    # Each row explodes into 35 combinations, but these are partially aggregated before the shuffle.
    both_present = F.col("x").isNotNull() & F.col("y").isNotNull()
    pair_stats = (
        history.select(
            "country",
            *air_measures,
            explode_measures(weather_measures).alias("weather", "x"),
        )
        .select(
            "country", "weather", "x", explode_measures(air_measures).alias("air", "y")
        )
        .withColumns({name: F.when(both_present, F.col(name)) for name in "xy"})
        .groupBy("country", "weather", "air")
        .agg(F.count("x").alias("pairs"), correlation("x", "y").alias("correlation"))
    )
    return pair_stats.select(
        "country",
        F.lit(list(weather_measures))[F.col("weather")].alias("weather_measure"),
        F.lit(list(air_measures))[F.col("air")].alias("air_measure"),
        "pairs",
        F.when(F.col("pairs") >= min_pairs, F.col("correlation")).alias("correlation"),
    )
