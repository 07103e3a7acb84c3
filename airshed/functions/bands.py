"""Air-quality bands, temperature bands and health guidelines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Inclusive upper bound of each European Air Quality Index band. The top band is unbounded.
AQI_UPPER_BOUNDS = {
    "Good": 20,
    "Fair": 40,
    "Moderate": 60,
    "Poor": 80,
    "Very poor": 100,
}
AQI_TOP_LABEL = "Extremely poor"
AQI_LABELS = (*AQI_UPPER_BOUNDS, AQI_TOP_LABEL, UNKNOWN)

# Exclusive upper bound of each temperature band, in degrees Celsius. The top band is unbounded.
TEMPERATURE_UPPER_BOUNDS = {"Freezing": 0, "Cold": 10, "Mild": 20, "Warm": 30}
TEMPERATURE_TOP_LABEL = "Hot"

# The World Health Organization's 2021 guidelines, in micrograms per cubic metre.
PM25_DAILY_LIMIT = 15
PM25_ANNUAL_LIMIT = 5
OZONE_8H_LIMIT = 100

# Completeness thresholds: a mean is valid only if at least 75% of its hours have a measurement.
MIN_HOURS_PER_DAY = 18
MIN_HOURS_PER_8H_WINDOW = 6

# Allows for floating-point error in a mean, which varies with summation order.
MEAN_TOLERANCE = 1e-9


def aqi_category(aqi_col: str = "european_aqi") -> Column:
    """Map an AQI value to its category label. Upper bounds are inclusive."""
    value = F.col(aqi_col)
    band = F.when(value.isNull(), UNKNOWN)
    for label, upper_bound in AQI_UPPER_BOUNDS.items():
        band = band.when(value <= upper_bound, label)
    return band.otherwise(AQI_TOP_LABEL)


def temperature_band(
    celsius_col: str = "temperature_2m", missing: str | None = UNKNOWN
) -> Column:
    """Map a temperature to its band label. Upper bounds are exclusive."""
    value = F.col(celsius_col)
    band = F.when(value.isNull(), missing)
    for label, upper_bound in TEMPERATURE_UPPER_BOUNDS.items():
        band = band.when(value < upper_bound, label)
    return band.otherwise(TEMPERATURE_TOP_LABEL)


def exceeds_limit(measure_col: str, limit: float) -> Column:
    """Return whether a measure exceeds ``limit``. Null input yields false rather than null."""
    value = F.col(measure_col)
    return value.isNotNull() & (value > limit)


def mean_exceeds_limit(mean_col: str, limit: float) -> Column:
    """Apply :func:`exceeds_limit` to a computed mean, with a tolerance for floating-point error."""
    return exceeds_limit(mean_col, limit + MEAN_TOLERANCE)


def is_unhealthy(aqi_col: str = "european_aqi") -> Column:
    """Return whether the AQI category is Poor or worse."""
    return exceeds_limit(aqi_col, AQI_UPPER_BOUNDS["Moderate"])


def who_flags(pm25_col: str = "pm2_5") -> dict[str, Column]:
    """Flag individual hourly values that exceed the WHO daily and annual PM2.5 guidelines."""
    return {
        "pm25_exceeds_who_24h": exceeds_limit(pm25_col, PM25_DAILY_LIMIT),
        "pm25_exceeds_who_annual": exceeds_limit(pm25_col, PM25_ANNUAL_LIMIT),
    }
