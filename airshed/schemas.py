"""Dataset schemas and measure names.

Times are UTC. Units are °C, %, km/h, mm and µg/m³.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
INSTANT = TimestampType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``, all nullable."""
    fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


CITY = struct(city=TEXT, country=TEXT, latitude=DOUBLE, longitude=DOUBLE)
CITY_FACTS = struct(
    city=TEXT,
    country=TEXT,
    country_name=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    population=LONG,
    timezone=TEXT,
)
CITY_CONFIG = struct(struct(entry_no=LONG), CITY)
CITY_DIRECTORY = struct(struct(line_no=LONG), CITY_FACTS)

RESPONSE = struct(
    response_id=LONG, city=TEXT, endpoint=TEXT, status=INT, body=TEXT, ingested_at=TEXT
)

WEATHER_BLOCK = struct(
    time=TEXT,
    temperature_2m=DOUBLE,
    relative_humidity_2m=LONG,
    wind_speed_10m=DOUBLE,
    weather_code=LONG,
)
AIR_BLOCK = struct(
    time=TEXT, pm10=DOUBLE, pm2_5=DOUBLE, european_aqi=LONG, ozone=DOUBLE
)
LANDING_RECORD = struct(
    CITY, weather=WEATHER_BLOCK, air_quality=AIR_BLOCK, ingested_at=TEXT
)
LANDING_LINE = struct(line_id=LONG, file_name=TEXT, line_text=TEXT)

LIVE_MEASURES = struct(
    temperature_2m=DOUBLE,
    relative_humidity_2m=INT,
    wind_speed_10m=DOUBLE,
    weather_code=INT,
    pm10=DOUBLE,
    pm2_5=DOUBLE,
    european_aqi=INT,
    ozone=DOUBLE,
)
READING = struct(
    CITY,
    struct(observed_at=INSTANT),
    LIVE_MEASURES,
    aqi_category=TEXT,
    ingested_at=INSTANT,
)

HOURLY_WEATHER = struct(
    temperature_2m=DOUBLE,
    apparent_temperature=DOUBLE,
    relative_humidity_2m=LONG,
    wind_speed_10m=DOUBLE,
    precipitation=DOUBLE,
    weather_code=LONG,
)
HOURLY_AIR = struct(
    pm2_5=DOUBLE,
    pm10=DOUBLE,
    european_aqi=LONG,
    ozone=DOUBLE,
    nitrogen_dioxide=DOUBLE,
    sulphur_dioxide=DOUBLE,
    carbon_monoxide=DOUBLE,
)
HOURLY_MEASURES = struct(HOURLY_WEATHER, HOURLY_AIR)
HISTORY = struct(CITY_FACTS, struct(observed_at=INSTANT), HOURLY_MEASURES)

# The natural key of a reading, and the columns that must be non-null for it to be valid.
READING_KEY = ("city", "observed_at")
REQUIRED_COLUMNS = ("city", "observed_at", "temperature_2m")

# Pollutant metrics available on the dashboard; the first is the default.
METRICS = ("european_aqi", "pm2_5", "pm10", "ozone", "nitrogen_dioxide")
