"""Join the config of polled cities to the city directory by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed import schemas
from airshed.operators.latest import greatest_per_key
from airshed.operators.lookup import join_lookup
from airshed.session import materialize


def _last_line_per_city(
    directory: DataFrame, *attribute_cols: str, **aggregates: Column
) -> DataFrame:
    lines = directory.select("city", "line_no", *attribute_cols)
    return greatest_per_key(lines, ["city"], ["line_no"], **aggregates).drop("line_no")


def build_city_reference(config: DataFrame, directory: DataFrame) -> DataFrame:
    """Enrich each config entry with attributes from the last directory line for its city.

    When null or empty, the country name defaults to the country code and the time zone to UTC.
    """

    def default_if_empty(column: str, default: Column) -> Column:
        return F.coalesce(F.nullif(column, F.lit("")), default)

    attributes = _last_line_per_city(
        directory, "country_name", "population", "timezone"
    )
    defaults = {
        "country_name": default_if_empty("country_name", F.col("country")),
        "timezone": default_if_empty("timezone", F.lit("UTC")),
    }
    enriched = join_lookup(config, attributes, ["city"]).withColumns(defaults)
    return enriched.select("entry_no", *schemas.CITY_FACTS.names)


def deduplicate_city_config(config: DataFrame) -> DataFrame:
    """Return the first config entry for each city."""
    entry = F.struct(
        "entry_no",
        *(name for name in config.columns if name not in ("entry_no", "city"))
    )
    return (
        config.groupBy("city")
        .agg(F.min(entry).alias("entry"))
        .select("city", "entry.*")
    )


def join_city_attributes(
    hourly_readings: DataFrame, config: DataFrame, directory: DataFrame
) -> DataFrame:
    """Join city attributes to each row, dropping rows whose city is not in the config."""
    # Spark estimates a join's size as the product of its inputs. Materialize the reference so it is seen as small.
    reference = materialize(
        build_city_reference(deduplicate_city_config(config), directory).drop(
            "entry_no"
        )
    )
    return hourly_readings.join(reference, "city")


def city_list_audit(config: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one row per config entry and ``issue`` that would distort its city's metrics."""
    normalized_name = F.lower(F.trim("city")).alias("loose_name")
    lookups = [
        (
            config.groupBy("city").agg(F.min("entry_no").alias("first_entry_no")),
            ["city"],
        ),
        (_last_line_per_city(directory, "population", matches=F.count("*")), ["city"]),
        (
            directory.groupBy("city", "country").agg(
                F.count("*").alias("country_matches")
            ),
            ["city", "country"],
        ),
        (
            directory.groupBy(normalized_name).agg(F.count("*").alias("loose_matches")),
            ["loose_name"],
        ),
    ]
    entries = config.select("entry_no", "city", "country", normalized_name)
    for lookup, keys in lookups:
        entries = join_lookup(entries, lookup, keys)

    in_directory = F.col("matches").isNotNull()
    issues = {
        "repeated": F.col("first_entry_no") < F.col("entry_no"),
        "unlisted": ~in_directory,
        "spelling": ~in_directory & F.col("loose_matches").isNotNull(),
        "ambiguous": F.col("matches") > 1,
        "wrong_country": in_directory & F.col("country_matches").isNull(),
        "no_population": in_directory & F.col("population").isNull(),
    }
    detected_issues = F.array_compact(
        F.array(*(F.when(condition, issue) for issue, condition in issues.items()))
    )
    return entries.select("entry_no", F.explode(detected_issues).alias("issue"), "city")
