"""Queries that analyse air pollution by time, location and weather conditions."""

from pyspark.sql import DataFrame, SparkSession

from airshed import schemas
from airshed.analytics import breakdowns, guidelines, sketches, spatial
from airshed.queries import sql
from airshed.sources.tables import read_table


def who_daily_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days and hours with PM2.5 above the WHO daily guideline, per city and month."""
    return guidelines.who_daily_exceedance(
        read_table(spark, data_dir, "hourly_history")
    )


WHO_DAILY_EXCEEDANCE_SQL = f"""
WITH {sql.DAILY_LEVELS}
SELECT h.city, date_trunc('month', observed_at)::DATE AS month_start, count(DISTINCT day) AS valid_days,
    count(DISTINCT day) FILTER (level > 15 + 1e-9) AS days_over, max(level) AS worst_level,
    count(*) FILTER (pm2_5 > 15) AS hours_over
FROM history h LEFT JOIN levels l ON l.city = h.city AND l.day = h.observed_at::DATE GROUP BY 1, 2"""


def rolling_24h_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour PM2.5 mean for each stored hour and flag daily guideline exceedances."""
    return guidelines.rolling_24h_pm25(read_table(spark, data_dir, "hourly_history"))


ROLLING_24H_PM25_SQL = f"""
WITH {sql.HISTORY}
SELECT city, observed_at, count(pm2_5) OVER w AS hours_present,
    CASE WHEN hours_present >= 18 THEN avg(pm2_5) OVER w END AS mean_24h,
    (mean_24h > 15 + 1e-9) IS TRUE AS exceeds
FROM history WINDOW w AS (PARTITION BY city ORDER BY observed_at RANGE INTERVAL 23 HOUR PRECEDING)"""


def ozone_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak 8-hour ozone mean per city and day and flag ozone guideline exceedances."""
    return guidelines.ozone_daily_peak(read_table(spark, data_dir, "hourly_history"))


OZONE_DAILY_PEAK_SQL = f"""
WITH {sql.HISTORY}, means AS (
    SELECT city, observed_at, CASE WHEN count(ozone) OVER w >= 6 THEN avg(ozone) OVER w END AS mean
    FROM history WINDOW w AS (PARTITION BY city ORDER BY observed_at RANGE INTERVAL 7 HOUR PRECEDING))
SELECT city, observed_at::DATE AS day, count(mean) AS windows, max(mean) AS peak_8h,
    (peak_8h > 100 + 1e-9) IS TRUE AS exceeds
FROM means GROUP BY 1, 2"""


def who_annual_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's population-weighted PM2.5 and the population exposed above the annual guideline."""
    return guidelines.who_annual_exposure(read_table(spark, data_dir, "hourly_history"))


WHO_ANNUAL_EXPOSURE_SQL = """
SELECT country, count(*) AS places, sum(population)::BIGINT AS people,
    sum(level * population) / people AS weighted_pm2_5,
    sum(if(level > 5 + 1e-9, population, 0))::BIGINT AS people_over, 100 * (people_over / people) AS people_over_pct
FROM (
    SELECT country, city, population, avg(pm2_5) AS level
    FROM hourly_history WHERE pm2_5 IS NOT NULL AND population > 0 GROUP BY ALL)
GROUP BY country"""


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes where a city's AQI is Poor or worse for at least three consecutive hours."""
    return guidelines.find_pollution_episodes(
        read_table(spark, data_dir, "hourly_history")
    )


POLLUTION_EPISODES_SQL = f"""
WITH {sql.HISTORY}, runs AS (
    SELECT *, observed_at - to_hours(row_number() OVER (PARTITION BY city ORDER BY observed_at)) AS run
    FROM history WHERE european_aqi > 60)
SELECT city, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS hours,
    max(european_aqi) AS peak_aqi, first(observed_at ORDER BY european_aqi DESC, observed_at) AS peak_at,
    avg(pm2_5) AS avg_pm2_5
FROM runs GROUP BY city, run HAVING hours >= 3"""


def worst_days_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five worst days by mean AQI, with their mean wind speed and PM2.5."""
    return guidelines.get_worst_days_per_city(
        read_table(spark, data_dir, "hourly_history")
    )


WORST_DAYS_PER_CITY_SQL = f"""
WITH {sql.HISTORY}, days AS (
    SELECT city, observed_at::DATE AS day, avg(european_aqi) AS avg_european_aqi, avg(pm2_5) AS avg_pm2_5,
        avg(wind_speed_10m) AS avg_wind
    FROM history GROUP BY ALL HAVING count(european_aqi) > 0)
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY avg_european_aqi DESC, day))::INT AS position,
    * EXCLUDE (city)
FROM days QUALIFY position <= 5"""


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate KPIs by country, city and month so that changing a filter needs no new scan."""
    return breakdowns.kpi_rollup(read_table(spark, data_dir, "hourly_history"))


KPI_ROLLUP_SQL = f"""
WITH {sql.HISTORY}, dated AS (SELECT *, date_trunc('month', observed_at)::DATE AS month_start FROM history)
SELECT 'city_month' AS level, country_name, city, month_start, {sql.HEADLINE_FIGURES} FROM dated GROUP BY ALL
UNION ALL SELECT 'city', country_name, city, NULL, {sql.HEADLINE_FIGURES} FROM dated GROUP BY 2, 3
UNION ALL SELECT 'country_month', country_name, NULL, month_start, {sql.HEADLINE_FIGURES} FROM dated GROUP BY 2, 4
UNION ALL SELECT 'country', country_name, NULL, NULL, {sql.HEADLINE_FIGURES} FROM dated GROUP BY 2
UNION ALL SELECT 'month', NULL, NULL, month_start, {sql.HEADLINE_FIGURES} FROM dated GROUP BY 4
UNION ALL SELECT 'all', NULL, NULL, NULL, {sql.HEADLINE_FIGURES} FROM dated HAVING count(*) > 0"""


def local_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean pollution by local hour, split into workdays and weekends."""
    return breakdowns.compute_local_time_profile(
        read_table(spark, data_dir, "hourly_history")
    )


LOCAL_TIME_PROFILE_SQL = """
WITH zoned AS (
    SELECT *, if(timezone IN (SELECT name FROM pg_timezone_names()), timezone, 'UTC') AS known_zone
    FROM hourly_history),
clocks AS (SELECT *, timezone(known_zone, to_timestamp(epoch(observed_at))) AS clock FROM zoned)
SELECT city, if(isodow(clock) > 5, 'weekend', 'workday') AS day_type, hour(clock)::INT AS local_hour,
    count(*) AS hours, avg(pm2_5) AS avg_pm2_5, avg(nitrogen_dioxide) AS avg_nitrogen_dioxide
FROM clocks GROUP BY ALL"""


def pollution_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pollution levels by temperature band, wind speed and precipitation."""
    return breakdowns.pollution_by_weather(
        read_table(spark, data_dir, "hourly_history")
    )


POLLUTION_BY_WEATHER_SQL = f"""
SELECT {sql.TEMPERATURE_BAND} AS temperature_band, 5 * floor(wind_speed_10m / 5)::BIGINT AS wind_from,
    precipitation > 0 AS wet, count(*) AS hours, avg(pm2_5) AS avg_pm2_5, avg(ozone) AS avg_ozone,
    100 * count(*) FILTER (european_aqi > 60) / count(*) AS unhealthy_pct
FROM hourly_history GROUP BY ALL"""


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every weather measure with every air quality measure, per country."""
    return breakdowns.measure_correlations(
        read_table(spark, data_dir, "hourly_history")
    )


MEASURE_CORRELATIONS_SQL = f"""
WITH weather AS (
    SELECT *, unnest({list(breakdowns.NUMERIC_WEATHER_MEASURES)}) AS weather_measure,
        unnest([{", ".join(breakdowns.NUMERIC_WEATHER_MEASURES)}]) AS x
    FROM hourly_history),
cells AS (
    SELECT country, weather_measure, x, unnest({schemas.HOURLY_AIR.names}) AS air_measure,
        unnest([{", ".join(schemas.HOURLY_AIR.names)}]) AS y
    FROM weather)
SELECT country, weather_measure, air_measure, count(x + y) AS pairs,
    CASE WHEN pairs >= 3 AND count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1
        THEN corr(x, y) END AS correlation
FROM cells GROUP BY 1, 2, 3"""


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each metric per country, since means hide hourly spikes."""
    return sketches.estimate_pollutant_percentiles(
        read_table(spark, data_dir, "hourly_history")
    )


def pollution_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate air quality to a one-degree grid, for maps with too many cities to plot individually."""
    return spatial.build_pollution_map_grid(
        read_table(spark, data_dir, "hourly_history")
    )


POLLUTION_MAP_GRID_SQL = """
SELECT floor(latitude)::BIGINT AS lat_from, floor(longitude)::BIGINT AS lon_from, count(DISTINCT city) AS cities,
    count(*) AS readings, avg(european_aqi) AS avg_european_aqi, avg(pm2_5) AS avg_pm2_5,
    first(city ORDER BY population DESC NULLS LAST, city) AS largest_city
FROM hourly_history WHERE latitude + longitude IS NOT NULL GROUP BY ALL"""

_PLACES = """
places AS (
    SELECT city, min(latitude) AS latitude, min(longitude) AS longitude, avg(pm2_5) AS mean_level
    FROM hourly_history GROUP BY city HAVING min(latitude) + min(longitude) IS NOT NULL)"""


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate PM2.5 between cities within 50 km, to distinguish regional pollution from local sources."""
    return spatial.compute_neighbour_correlation(
        read_table(spark, data_dir, "hourly_history")
    )


NEIGHBOUR_CORRELATION_SQL = f"""
WITH {_PLACES}, near AS (
    SELECT a.city AS city_a, b.city AS city_b, {sql.distance_km("a", "b")} AS distance_km
    FROM places a JOIN places b ON a.city < b.city WHERE distance_km <= 50)
SELECT city_a, city_b, distance_km, count(*) AS shared_hours,
    CASE WHEN count(DISTINCT a.pm2_5) > 1 AND count(DISTINCT b.pm2_5) > 1
        THEN corr(a.pm2_5, b.pm2_5) END AS correlation
FROM near JOIN hourly_history a ON a.city = city_a
JOIN hourly_history b ON b.city = city_b AND b.observed_at = a.observed_at
WHERE a.pm2_5 + b.pm2_5 IS NOT NULL GROUP BY ALL HAVING shared_hours >= 48"""


def estimate_unmonitored_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PM2.5 for unmonitored directory cities from the three nearest monitored cities."""
    directory_df, history_df = (
        read_table(spark, data_dir, name)
        for name in ("city_directory", "hourly_history")
    )
    return spatial.estimate_unmonitored_cities(directory_df, history_df)


ESTIMATE_UNMONITORED_CITIES_SQL = f"""
WITH {_PLACES}, stations AS (FROM places WHERE mean_level IS NOT NULL),
targets AS (FROM city_directory ANTI JOIN stations USING (city) WHERE latitude + longitude IS NOT NULL),
nearest AS (
    SELECT t.line_no, t.city, s.city AS station, s.mean_level,
        CASE WHEN s.city IS NOT NULL THEN {sql.distance_km("t", "s")} END AS km
    FROM targets t LEFT JOIN stations s ON s.city IS DISTINCT FROM t.city
    QUALIFY row_number() OVER (PARTITION BY t.line_no ORDER BY km, s.city) <= 3)
SELECT line_no, city, count(station)::INT AS stations, first(station ORDER BY km, station) AS nearest_city,
    min(km) AS nearest_km,
    sum(mean_level / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS estimated_pm2_5
FROM nearest GROUP BY line_no, city"""


def regional_smog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find smog events across neighbouring cities and consecutive days, with their extent and duration."""
    return spatial.find_regional_smog_events(
        read_table(spark, data_dir, "hourly_history")
    )


REGIONAL_SMOG_EVENTS_SQL = f"""
WITH RECURSIVE {sql.DAILY_LEVELS}, {_PLACES},
smog AS (SELECT *, row_number() OVER (ORDER BY day, city) AS node FROM levels WHERE level > 15 + 1e-9),
near AS (
    SELECT a.city AS here, b.city AS there FROM places a JOIN places b ON {sql.distance_km("a", "b")} <= 50
    UNION SELECT city, city FROM smog),
links AS (
    SELECT a.node, b.node AS other FROM smog a JOIN near ON here = a.city
    JOIN smog b ON there = b.city AND abs(a.day - b.day) <= 1),
reached(node, origin) AS (
    SELECT node, node FROM smog UNION SELECT other, origin FROM reached JOIN links USING (node) WHERE origin < other)
SELECT min(day) AS first_day, arg_min(city, node) AS first_city, max(day) AS last_day,
    count(DISTINCT city) AS cities, count(*) AS city_days, max(level) AS peak_level
FROM smog JOIN (SELECT node, min(origin) AS event FROM reached GROUP BY node) USING (node) GROUP BY event"""
