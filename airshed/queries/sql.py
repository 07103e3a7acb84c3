"""DuckDB SQL fragments shared by the queries' ``*_SQL`` constants. Timestamps are naive UTC."""

from airshed import schemas

LABELS = (
    "('Good', 'Fair', 'Moderate', 'Poor', 'Very poor', 'Extremely poor', 'Unknown')"
)
READING_ID = "md5(city || '|' || strftime(observed_at, '%Y-%m-%d %H:%M:%S+00'))"
HOURLY_MEASURES = ", ".join(schemas.HOURLY_MEASURES.names)

AQI_CATEGORY = """CASE WHEN european_aqi > 100 THEN 'Extremely poor' WHEN european_aqi > 80 THEN 'Very poor'
    WHEN european_aqi > 60 THEN 'Poor' WHEN european_aqi > 40 THEN 'Moderate' WHEN european_aqi > 20 THEN 'Fair'
    WHEN european_aqi IS NOT NULL THEN 'Good' ELSE 'Unknown' END"""

TEMPERATURE_BAND = """CASE WHEN temperature_2m >= 30 THEN 'Hot' WHEN temperature_2m >= 20 THEN 'Warm'
    WHEN temperature_2m >= 10 THEN 'Mild' WHEN temperature_2m >= 0 THEN 'Cold'
    WHEN temperature_2m < 0 THEN 'Freezing' END"""


def _parse_timestamp_strict(text: str, pattern: str) -> str:
    parsed = f"try_strptime({text}, '{pattern}')"
    return f"CASE WHEN strftime({parsed}, '{pattern}') = ({text}) THEN {parsed} END"


def parse_minute_timestamp(text: str) -> str:
    return _parse_timestamp_strict(text, "%Y-%m-%dT%H:%M")


def parse_second_timestamp(text: str) -> str:
    return _parse_timestamp_strict(text, "%Y-%m-%dT%H:%M:%SZ")


def nan_to_null(value: str) -> str:
    return f"if(isnan({value}), NULL, {value})"


def rounded_ratio(numerator: str, denominator: str, digits: int, to_even: bool) -> str:
    """Return SQL that rounds the exact quotient of two integers using 128-bit arithmetic."""
    dividend = f"(abs(({numerator})::HUGEINT) * {10**digits})"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    rounded = f"((2 * {dividend} + {divisor}) // (2 * {divisor}))"
    if to_even:
        rounded = f"({rounded} - (2 * ({dividend} % {divisor}) = {divisor} AND {rounded} % 2 = 1)::INT)"
    return f"((sign({numerator}) * {rounded})::DOUBLE / {10**digits})"


def rounded_mean(value: str, digits: int, to_even: bool = False) -> str:
    """Return a SQL aggregate for the rounded mean, computed from the values' decimal string representations."""
    scaled = f"replace({value}::VARCHAR::DECIMAL(38, 18)::VARCHAR, '.', '')::HUGEINT"
    return rounded_ratio(
        f"sum({scaled})", f"count({value})::HUGEINT * {10**18}", digits, to_even
    )


def distance_km(a: str, b: str) -> str:
    return f"""2 * 6371 * asin(least(1, sqrt(pow(sin(radians({a}.latitude - {b}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * pow(sin(radians({a}.longitude - {b}.longitude) / 2), 2))))"""


def json_object(text: str) -> str:
    """Return SQL that evaluates to ``text`` if it is a valid JSON object, otherwise null."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_struct(document: str, path: str, schema) -> str:
    """Return SQL that parses the object at ``path`` with a Spark schema. Fields of the wrong JSON type are null."""
    numeric_types = {
        schemas.DOUBLE: ("DOUBLE", "'DOUBLE', "),
        schemas.LONG: ("BIGINT", ""),
    }
    fields = []
    for field in schema:
        field_path = f"{path}.{field.name}"
        value = f"json_extract_string({document}, '{field_path}')"
        if field.dataType in numeric_types:
            sql_type, extra_json_types = numeric_types[field.dataType]
            is_number = f"json_type({document}, '{field_path}') IN ({extra_json_types}'BIGINT', 'UBIGINT')"
            value = f"CASE WHEN {is_number} THEN try_cast({value} AS {sql_type}) END"
        elif field.dataType != schemas.TEXT:
            nested = json_struct(document, field_path, field.dataType)
            value = f"CASE WHEN json_type({document}, '{field_path}') = 'OBJECT' THEN {nested} END"
        fields.append(f"'{field.name}': {value}")
    return "{" + ", ".join(fields) + "}"


def select_latest(relation: str, *tiebreakers: str) -> str:
    """Return SQL that deduplicates readings, keeping the latest ingested row per city and observation time."""
    sort_columns = """ingested_at temperature_2m wind_speed_10m country latitude longitude relative_humidity_2m
        weather_code pm10 pm2_5 european_aqi ozone""".split()
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in (*sort_columns, *tiebreakers)
    )
    return f"FROM {relation} QUALIFY row_number() OVER (PARTITION BY city, observed_at ORDER BY {order_by}) = 1"


def readings_ctes(records: str) -> str:
    """Build the ``flat``, ``valid`` and ``readings`` CTEs over a relation of landing records."""
    return f"""
flat AS (
    SELECT city, country, {nan_to_null("latitude")} AS latitude, {nan_to_null("longitude")} AS longitude,
        {parse_minute_timestamp("weather.time")} AS observed_at,
        {nan_to_null("weather.temperature_2m")} AS temperature_2m,
        try_cast(weather.relative_humidity_2m AS INT) AS relative_humidity_2m,
        {nan_to_null("weather.wind_speed_10m")} AS wind_speed_10m,
        try_cast(weather.weather_code AS INT) AS weather_code,
        {nan_to_null("air_quality.pm10")} AS pm10, {nan_to_null("air_quality.pm2_5")} AS pm2_5,
        try_cast(air_quality.european_aqi AS INT) AS european_aqi, {nan_to_null("air_quality.ozone")} AS ozone,
        {parse_second_timestamp("ingested_at")} AS ingested_at
    FROM {records}),
valid AS (FROM flat WHERE city IS NOT NULL AND observed_at IS NOT NULL AND temperature_2m IS NOT NULL),
readings AS ({select_latest("valid")})"""


def last_calls_cte(responses: str) -> str:
    """Build the ``calls`` CTE: the latest attempt per poll and endpoint, with a null ``document`` if it failed."""
    return f"""
calls AS (
    SELECT * EXCLUDE (body), CASE WHEN status < 400 THEN {json_object("body")} END AS document
    FROM {responses}
    QUALIFY response_id = max(response_id) OVER (PARTITION BY city, ingested_at, endpoint))"""


READINGS = readings_ctes("landing_records")

PROCESSED = """
processed AS (
    SELECT * REPLACE (timezone('UTC', observed_at) AS observed_at, timezone('UTC', ingested_at) AS ingested_at)
    FROM processed_readings)"""

STAGED = f"{PROCESSED}, readings AS ({select_latest('processed', 'aqi_category')})"

FACT = """
fact AS (
    SELECT r.*, d.country_name, d.population, d.timezone
    FROM readings r LEFT JOIN city_directory d ON r.city = d.city AND r.country = d.country)"""

COUNTRY_MART = f"""
SELECT country, country_name, count(*) AS reading_count,
    {rounded_mean("pm2_5", 2)} AS avg_pm2_5, {rounded_mean("pm10", 2)} AS avg_pm10,
    {rounded_mean("european_aqi", 1)} AS avg_european_aqi, {rounded_mean("ozone", 1)} AS avg_ozone,
    max(observed_at) AS latest_observed_at
FROM fact GROUP BY country, country_name"""

HISTORY = "history AS (SELECT * REPLACE (timezone('UTC', observed_at) AS observed_at) FROM hourly_history)"

HEADLINE_FIGURES = """count(*) AS readings, count(DISTINCT city) AS cities, avg(european_aqi) AS avg_european_aqi,
    100 * count(*) FILTER (european_aqi > 60) / nullif(count(*), 0) AS unhealthy_pct,
    count(*) FILTER (pm2_5 > 15) AS who_hours"""

METRIC_VALUES = f"""{HISTORY},
metric_values AS (
    SELECT *, unnest({list(schemas.METRICS)}) AS metric, unnest([{", ".join(schemas.METRICS)}]) AS amount
    FROM history)"""

DAILY_LEVELS = f"""{HISTORY},
levels AS (
    SELECT city, observed_at::DATE AS day, avg(pm2_5) AS level
    FROM history GROUP BY ALL HAVING count(pm2_5) >= 18)"""

PAIRS = f"""{HISTORY},
pairs AS (
    SELECT observed_at::DATE AS day, city, avg(wind_speed_10m) AS wind, avg(pm2_5) AS pm25
    FROM history GROUP BY ALL HAVING wind IS NOT NULL AND pm25 IS NOT NULL)"""


def exploded_hours_cte(calls: str) -> str:
    """Build the ``hours`` CTE, which explodes each ``document`` into one row per element of its time array."""
    names = ("time", *schemas.HOURLY_MEASURES.names)
    unnest_sql = ", ".join(
        f"unnest(json_extract_string(document, '$.hourly.{name}[*]')) AS {name}"
        for name in names
    )
    measure_exprs = []
    for field in schemas.HOURLY_MEASURES:
        as_double = f"try_cast({field.name} AS DOUBLE)"
        cast_expr = (
            f"try_cast(round_even({as_double}, 0) AS BIGINT)"
            if field.dataType == schemas.LONG
            else as_double
        )
        measure_exprs.append(
            f"CASE WHEN isfinite({as_double}) THEN {cast_expr} END AS {field.name}"
        )
    return f"""
hours AS (
    SELECT response_id, position::INT AS position, city, endpoint, ingested_at, {parse_minute_timestamp("time")} AS observed_at,
        {", ".join(measure_exprs)}
    FROM (
        SELECT response_id, city, endpoint, ingested_at, {unnest_sql},
            unnest(range(json_array_length(document, '$.hourly.time')::BIGINT)) AS position
        FROM {calls})
    WHERE position IS NOT NULL)"""


FETCHED = f"""{last_calls_cte("archive_responses")}, {exploded_hours_cte("calls")},
matched AS (
    SELECT w.city, w.observed_at, w.response_id AS fetch_id,
        {", ".join(f"w.{name}" for name in schemas.HOURLY_WEATHER.names)},
        {", ".join(f"a.{name}" for name in schemas.HOURLY_AIR.names)}
    FROM hours w
    JOIN calls c ON c.city = w.city AND c.ingested_at = w.ingested_at AND c.endpoint = 'air_quality'
    LEFT JOIN hours a ON a.response_id = c.response_id AND a.observed_at = w.observed_at
    WHERE w.endpoint = 'weather' AND c.document IS NOT NULL
        AND w.observed_at IS NOT NULL AND w.temperature_2m IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY w.response_id, w.observed_at ORDER BY w.position, a.position) = 1),
fetched AS (
    SELECT * EXCLUDE (fetch_id) FROM matched WHERE city IN (SELECT city FROM city_config)
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY city, observed_at))"""

COMPLETED_CITIES = """
completed AS (
    SELECT c.entry_no, c.city, c.country, coalesce(nullif(d.country_name, ''), c.country) AS country_name,
        c.latitude, c.longitude, d.population, coalesce(nullif(d.timezone, ''), 'UTC') AS timezone
    FROM city_config c LEFT JOIN city_directory d ON c.city = d.city
    QUALIFY row_number() OVER (PARTITION BY c.entry_no ORDER BY d.line_no DESC) = 1)"""
