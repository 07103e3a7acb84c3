"""Spatial pollution analytics: grid summaries, neighbour analysis and regional events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.analytics.guidelines import compute_daily_pm25_means
from airshed.functions.bands import PM25_DAILY_LIMIT, mean_exceeds_limit
from airshed.functions.geo import great_circle_km, has_valid_coordinates
from airshed.functions.stats import correlation
from airshed.functions.times import hour_of_day, utc_day
from airshed.operators import proximity
from airshed.operators.components import label_components
from airshed.operators.nearest import find_nearest_stations
from airshed.session import materialize

NEIGHBOUR_RADIUS_KM = 50.0

# Number of days of a city's hourly values that are packed into one row for the shuffle.
SEASON_DAYS = 92


def get_city_locations(history: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one location per city (minimum latitude and longitude), dropping invalid coordinates."""
    agg_exprs = {
        "latitude": F.min("latitude"),
        "longitude": F.min("longitude"),
    } | aggregates
    return (
        history.groupBy("city")
        .agg(*(agg_expr.alias(name) for name, agg_expr in agg_exprs.items()))
        .filter(has_valid_coordinates())
    )


def build_pollution_map_grid(history: DataFrame) -> DataFrame:
    """Average air quality per one-degree cell, labelled by its most populous city. Hours are weighted equally."""
    measures = ("european_aqi", "pm2_5")
    city_partials = (
        history.filter(has_valid_coordinates())
        .groupBy(
            F.floor("latitude").alias("lat_from"),
            F.floor("longitude").alias("lon_from"),
            "city",
        )
        .agg(
            F.count("*").alias("readings"),
            F.max("population").alias("population"),
            *(
                F.sum(F.col(name).cast("double")).alias(f"{name}_sum")
                for name in measures
            ),
            *(F.count(name).alias(f"{name}_count") for name in measures),
        )
    )
    population_desc_key = F.struct(
        F.isnull("population"), F.bitwise_not("population"), "city"
    )
    return city_partials.groupBy("lat_from", "lon_from").agg(
        F.count("*").alias("cities"),
        F.sum("readings").alias("readings"),
        *(
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"avg_{name}"
            )
            for name in measures
        ),
        F.min(population_desc_key)["city"].alias("largest_city"),
    )


def compute_neighbour_correlation(
    history: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_shared_hours: int = 48,
    tile_size: int = 32,
) -> DataFrame:
    """Compute the PM2.5 correlation for each pair of cities within ``radius_km``, over their shared hours.

    A city's hourly values are replicated once per tile of pairs rather than once per neighbour. Each tile is
    joined and partially aggregated in the same task, which then shuffles at most one row per pair and season.
    """
    hourly_readings = history.filter(F.col("pm2_5").isNotNull()).withColumn(
        "hour", hour_of_day("observed_at")
    )
    values_by_hour = F.expr(
        "array("
        + ", ".join(f"max(IF(hour = {hour}, pm2_5, NULL))" for hour in range(24))
        + ")"
    )
    city_days = hourly_readings.groupBy(
        "city", F.unix_date(utc_day("observed_at")).alias("day")
    ).agg(values_by_hour.alias("hours"))
    values_by_day = F.map_from_entries(F.collect_list(F.struct("day", "hours"))).alias(
        "days"
    )
    city_seasons = city_days.groupBy(
        "city", F.floor(F.col("day") / SEASON_DAYS).alias("season")
    ).agg(values_by_day)
    eligible_cities = materialize(
        get_city_locations(history, hours=F.count("pm2_5")).filter(
            F.col("hours") >= min_shared_hours
        )
    )
    tile_assignments = materialize(
        proximity.assign_pair_tiles(eligible_cities, radius_km, tile_size).join(
            eligible_cities, "city"
        )
    )

    def build_join_side(side: str) -> DataFrame:
        city_struct = F.struct("city", "latitude", "longitude", "days").alias(side)
        return city_seasons.join(tile_assignments, "city").select(
            F.explode(f"city_{side}_tiles").alias("tile"), "season", city_struct
        )

    candidate_pairs = build_join_side("a").join(
        build_join_side("b"), ["tile", "season"]
    )
    pair_cols = {
        "city_a": F.col("a.city"),
        "city_b": F.col("b.city"),
        "distance_km": great_circle_km("a", "b"),
    }
    zipped_days = F.map_zip_with(
        "a.days", "b.days", lambda _, a, b: F.struct(a.alias("a"), b.alias("b"))
    )
    return (
        candidate_pairs.withColumns(pair_cols)
        .filter(
            (F.col("city_a") < F.col("city_b")) & (F.col("distance_km") <= radius_km)
        )
        .select(*pair_cols, F.inline(F.map_values(zipped_days)))
        .select(*pair_cols, F.inline(F.arrays_zip("a", "b")))
        .dropna(subset=["a", "b"])
        .groupBy("city_a", "city_b", "distance_km")
        .agg(
            F.count("*").alias("shared_hours"),
            correlation("a", "b").alias("correlation"),
        )
        .filter(F.col("shared_hours") >= min_shared_hours)
    )


def estimate_unmonitored_cities(
    directory: DataFrame, history: DataFrame, num_neighbours: int = 3
) -> DataFrame:
    """Estimate PM2.5 for unmonitored directory rows with valid coordinates from the nearest monitored cities.

    Uses inverse squared distance weighting, with distances clamped to a minimum of 1 km.
    """
    stations = materialize(
        get_city_locations(history, level=F.avg("pm2_5")).filter(
            F.col("level").isNotNull()
        )
    )
    unmonitored = directory.filter(has_valid_coordinates()).join(
        stations, "city", "left_anti"
    )

    weight = F.greatest("distance_km", F.lit(1.0)) ** -2
    nearest = find_nearest_stations(unmonitored, "line_no", stations, num_neighbours)
    estimates = nearest.groupBy("line_no").agg(
        F.count("*").cast("int").alias("stations"),
        F.min(F.struct("distance_km", "city"))["city"].alias("nearest_city"),
        F.min("distance_km").alias("nearest_km"),
        (F.sum(weight * F.col("level")) / F.sum(weight)).alias("estimated_pm2_5"),
    )
    return (
        unmonitored.select("line_no", "city")
        .join(estimates, "line_no", "left")
        .fillna({"stations": 0})
    )


def find_regional_smog_events(
    history: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return one row per connected component of smog days, linked within ``radius_km`` and over consecutive days.

    Smog days in the same fine grid cell on the same date are always connected, so the graph has one node
    per cell and date, and its size is independent of the number of cities per cell. A city without a
    location is treated as its own cell.
    """

    def build_node_id(cell_col: str, day: Column | str) -> Column:
        return F.concat_ws(" ", F.col(cell_col).cast("string"), day)

    smog_days = compute_daily_pm25_means(history).filter(
        mean_exceeds_limit("level", PM25_DAILY_LIMIT)
    )
    city_cells = proximity.with_fine_cell(get_city_locations(history), radius_km)
    cell_key = F.coalesce(
        F.col("cell").cast("string"), F.concat(F.lit("unlocated "), "city")
    )
    smog_nodes = materialize(
        smog_days.join(city_cells, "city", "left")
        .withColumn("place", cell_key)
        .withColumn("event", build_node_id("place", "day"))
    )

    spatial_edges = proximity.find_connected_cells(smog_nodes, radius_km).select(
        build_node_id("cell", "day"), build_node_id("other_cell", "other_day")
    )
    temporal_edges = (
        smog_nodes.select(
            F.col("event").alias("a"),
            build_node_id("place", F.date_add("day", 1)).alias("b"),
        )
        .distinct()
        .join(smog_nodes.select(F.col("event").alias("b")).distinct(), "b", "left_semi")
    )
    events = label_components(
        smog_nodes, "event", temporal_edges.union(spatial_edges)
    ).groupBy("event")
    return events.agg(
        F.min("day").alias("first_day"),
        F.min(F.struct("day", "city"))["city"].alias("first_city"),
        F.max("day").alias("last_day"),
        F.count_distinct("city").alias("cities"),
        F.count("*").alias("city_days"),
        F.max("level").alias("peak_level"),
    ).drop("event")
