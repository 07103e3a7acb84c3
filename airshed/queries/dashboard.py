"""Queries for the dashboard's panels, filters and CSV export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import coverage, panels, trend
from airshed.operators.history import Selection, filter_readings, prepare_for_reporting
from airshed.plans import dashboard
from airshed.queries import sql
from airshed.schemas import METRICS
from airshed.session import new_work_folder
from airshed.sources.tables import read_table

# Fixed country and date filters for the winter report.
WINTER = Selection(
    countries=("Aldrovia", "Brenmarch", "Corvessa"),
    first_day=date(2025, 12, 1),
    last_day=date(2026, 2, 28),
)

# The reporting year runs from June to May.
REPORTING_MONTHS = (
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
)

_WINTER_CITIES = (
    f"SELECT DISTINCT city FROM history WHERE country_name IN {WINTER.countries}"
)
_WINTER_ROWS = f"""
FROM history
WHERE city IN ({_WINTER_CITIES}) AND observed_at::DATE BETWEEN '{WINTER.first_day}' AND '{WINTER.last_day}'"""

_PER_CITY = f"""{sql.METRIC_VALUES},
per_city AS (
    SELECT metric, city, country_name, latitude, longitude, population,
        {sql.rounded_mean("amount", 1, to_even=True)} AS value, count(*) AS readings
    FROM metric_values WHERE country_name IS NOT NULL AND latitude + longitude + population IS NOT NULL
    GROUP BY ALL)"""


def _read_tallies(spark: SparkSession, data_dir: str, metrics=METRICS) -> DataFrame:
    return panels.to_partial_aggregates(
        read_table(spark, data_dir, "hourly_history"), metrics
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full history for reporting, adding the UTC day and casting every metric to double."""
    return prepare_for_reporting(read_table(spark, data_dir, "hourly_history"))


LOAD_HISTORY_SQL = f"""
WITH {sql.HISTORY} SELECT * REPLACE (european_aqi::DOUBLE AS european_aqi), observed_at::DATE AS day FROM history"""


def worst_and_cleanest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities with the highest and lowest mean AQI."""
    return panels.get_worst_and_cleanest_cities(
        _read_tallies(spark, data_dir, ["european_aqi"])
    )


WORST_AND_CLEANEST_SQL = f"""
WITH {_PER_CITY}
SELECT first(city ORDER BY value DESC, city) AS worst_city, max(value) AS worst_aqi,
    first(city ORDER BY value, city) AS cleanest_city, min(value) AS cleanest_aqi
FROM per_city WHERE metric = 'european_aqi' AND value IS NOT NULL"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize every panel for all cities and days, and return the headline metrics."""
    history = read_table(spark, data_dir, "hourly_history")
    return dashboard.refresh_dashboard(
        history, new_work_folder(spark, "dashboard")
    ).headline


DASHBOARD_REFRESH_SQL = f"""
FROM (SELECT {sql.HEADLINE_FIGURES} FROM hourly_history) POSITIONAL JOIN ({WORST_AND_CLEANEST_SQL})"""


def export_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the winter selection to CSV and read it back."""
    history = read_table(spark, data_dir, "hourly_history")
    return dashboard.export_filtered(history, WINTER, new_work_folder(spark, "export"))


EXPORT_FILTERED_SQL = f"""
WITH {sql.HISTORY}
SELECT * REPLACE (nullif(city, '') AS city, nullif(country, '') AS country, nullif(timezone, '') AS timezone,
        nullif(country_name, '') AS country_name, european_aqi::DOUBLE AS european_aqi),
    observed_at::DATE AS day
{_WINTER_ROWS}"""


def selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and headline metrics for the winter selection."""
    filtered = filter_readings(read_table(spark, data_dir, "hourly_history"), WINTER)
    return panels.selection_summary(
        panels.to_partial_aggregates(filtered, ["european_aqi"])
    )


SELECTION_SUMMARY_SQL = (
    f"WITH {sql.HISTORY} SELECT {sql.HEADLINE_FIGURES} {_WINTER_ROWS}"
)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options: all countries, the cities in the winter selection, and the full date range."""
    return coverage.filter_domains(
        read_table(spark, data_dir, "hourly_history"), WINTER.countries
    )


FILTER_DOMAINS_SQL = f"""
WITH {sql.HISTORY}
SELECT *, row_number() OVER (PARTITION BY domain ORDER BY value) AS position
FROM (
    SELECT 'country' AS domain, country_name AS value FROM history
    UNION SELECT 'city', city FROM ({_WINTER_CITIES})
    UNION SELECT 'first_day', min(observed_at)::DATE::VARCHAR FROM history
    UNION SELECT 'last_day', max(observed_at)::DATE::VARCHAR FROM history)
WHERE value IS NOT NULL"""


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by the mean of each metric, including coordinates and population for the map."""
    return panels.city_ranking(_read_tallies(spark, data_dir))


CITY_RANKING_SQL = f"""
WITH {_PER_CITY}
SELECT metric, row_number() OVER (PARTITION BY metric
        ORDER BY value DESC NULLS LAST, city, country_name, latitude, longitude, population) AS position,
    * EXCLUDE (metric)
FROM per_city"""


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean of each metric per city."""
    return panels.daily_series(_read_tallies(spark, data_dir))


DAILY_SERIES_SQL = f"""
WITH {sql.METRIC_VALUES}
SELECT metric, observed_at::DATE AS day, city, avg(amount) AS value FROM metric_values GROUP BY ALL"""


def hour_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean of each metric by hour of day and reporting month for the heat map."""
    return panels.hour_month_matrix(
        _read_tallies(spark, data_dir), METRICS, REPORTING_MONTHS
    )


HOUR_MONTH_MATRIX_SQL = f"""
WITH {sql.METRIC_VALUES}, cells AS (
    SELECT metric, hour(observed_at)::INT AS hour, strftime(observed_at, '%b') AS month,
        {sql.rounded_mean("amount", 1, to_even=True)} AS value
    FROM metric_values WHERE amount IS NOT NULL GROUP BY ALL)
FROM cells PIVOT (max(value) FOR month IN {REPORTING_MONTHS} GROUP BY metric, hour)"""


def month_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month names in order of first appearance in the history."""
    return coverage.get_month_order(read_table(spark, data_dir, "hourly_history"))


MONTH_ORDER_SQL = f"""
WITH {sql.HISTORY}
SELECT strftime(observed_at, '%b') AS month_name, min(observed_at) AS first_observed_at,
    (row_number() OVER (ORDER BY min(observed_at)))::INT AS position
FROM history GROUP BY 1"""


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of hours in each AQI band per city."""
    return panels.category_mix(_read_tallies(spark, data_dir, metrics=()))


CATEGORY_MIX_SQL = f"""
WITH bands AS (SELECT city, {sql.AQI_CATEGORY} AS aqi_category, count(*) AS hours FROM hourly_history GROUP BY ALL)
SELECT city, aqi_category, hours, {sql.rounded_ratio("100 * hours", "total", 1, to_even=True)} AS share
FROM bands JOIN (SELECT city, count(*) AS total FROM hourly_history GROUP BY city) USING (city)"""


def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by how often PM2.5 exceeds the daily guideline and by population-weighted exposure."""
    return panels.population_exposure(_read_tallies(spark, data_dir, metrics=()))


POPULATION_EXPOSURE_SQL = f"""
WITH hours AS (
    SELECT city, population, count(*) AS total_hours, count(*) FILTER (pm2_5 > 15) AS unhealthy_hours
    FROM hourly_history WHERE population IS NOT NULL GROUP BY ALL),
figures AS (
    SELECT *, {sql.rounded_ratio("100 * unhealthy_hours", "total_hours", 1, to_even=True)} AS exceedance_pct,
        {sql.rounded_ratio("population::HUGEINT * unhealthy_hours", "1000 * total_hours", 0, to_even=True)}
        AS exposure_index
    FROM hours)
SELECT *, row_number() OVER (ORDER BY exposure_index DESC, city, population) AS exposure_position,
    row_number() OVER (ORDER BY exceedance_pct DESC, city, population) AS exceedance_position
FROM figures"""


def daily_wind_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean wind speed and PM2.5 per city for the scatter plot."""
    return panels.daily_wind_pm25(_read_tallies(spark, data_dir, ["pm2_5"]))


DAILY_WIND_PM25_SQL = f"WITH {sql.PAIRS} FROM pairs"

_FITS = "count(*) >= 3 AND max(wind) - min(wind) >= 1e-9"
_LINE = f"""count(*) AS pairs,
    CASE WHEN {_FITS} AND max(pm25) - min(pm25) >= 1e-9 THEN corr(pm25, wind) END AS correlation,
    CASE WHEN {_FITS} THEN regr_slope(pm25, wind) END AS slope,
    CASE WHEN {_FITS} THEN regr_intercept(pm25, wind) END AS intercept"""


def wind_pm25_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and least-squares regression of PM2.5 on wind speed over all city-days."""
    return trend.wind_pm25_fit(daily_wind_pm25(spark, data_dir))


WIND_PM25_FIT_SQL = f"WITH {sql.PAIRS} SELECT {_LINE} FROM pairs"


def wind_pm25_fit_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress PM2.5 on wind speed per city to show where low wind has the largest effect."""
    return trend.wind_pm25_fit(daily_wind_pm25(spark, data_dir), "city")


WIND_PM25_FIT_BY_CITY_SQL = (
    f"WITH {sql.PAIRS} SELECT city, {_LINE} FROM pairs GROUP BY city"
)


def wind_pm25_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50 evenly spaced points on the scatter plot's trend line."""
    return trend.wind_pm25_trend(daily_wind_pm25(spark, data_dir))


WIND_PM25_TREND_SQL = f"""
WITH {sql.PAIRS}, line AS (SELECT {_LINE}, min(wind) AS low, max(wind) AS high FROM pairs)
SELECT point::INT AS point, low + (high - low) * point / 49 AS wind, intercept + slope * wind AS pm25
FROM (SELECT *, unnest(range(50)) AS point FROM line WHERE slope IS NOT NULL)"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 50 city-days per country to limit the scatter plot size."""
    return trend.scatter_sample(
        panels.daily_wind_pm25(_read_tallies(spark, data_dir, ["pm2_5"]), "country")
    )


SCATTER_SAMPLE_SQL = f"""
WITH {sql.HISTORY}, points AS (
    SELECT country, city, observed_at::DATE AS day, avg(wind_speed_10m) AS wind, avg(pm2_5) AS pm25
    FROM history GROUP BY ALL HAVING wind IS NOT NULL AND pm25 IS NOT NULL)
SELECT *, greatest(1, count(*) OVER (PARTITION BY country) / 50) AS weight
FROM points QUALIFY row_number() OVER (PARTITION BY country ORDER BY md5(city || '|' || day)) <= 50"""
