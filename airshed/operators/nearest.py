"""Exact k-nearest-neighbour search on the globe, with no distance limit.

Stations are indexed in a tree of nested cubes. All targets traverse it together, with one equi-join per
level, and each prunes the cells that cannot contain one of its nearest stations. A remote target is therefore
never compared with every station in a dense region.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import geo
from airshed.session import materialize

# Each level splits every axis in four, so leaf cells are 12 m wide.
LEVELS = 10
BITS_PER_AXIS = 2
BITS_PER_LEVEL = BITS_PER_AXIS * len(geo.AXES)


def _leaf_cell_id() -> Column:
    """Return a point's leaf cell ID: a leading 1 bit, followed by the bits of each level from the root down."""
    half_width_km = geo.EARTH_RADIUS_KM + 1
    cells_per_axis = 2 ** (BITS_PER_AXIS * LEVELS)
    terms = [f"{2 ** (BITS_PER_LEVEL * LEVELS)}L"]
    for axis_index, axis in enumerate(geo.AXES):
        coordinate = f"floor(({axis} + {half_width_km}) / {2 * half_width_km} * {cells_per_axis})"
        for height in range(LEVELS):
            bits = f"shiftright({coordinate}, {BITS_PER_AXIS * height}) % {2**BITS_PER_AXIS}"
            terms.append(
                f"shiftleft({bits}, {BITS_PER_LEVEL * height + BITS_PER_AXIS * axis_index})"
            )
    return F.expr(" + ".join(terms))


def _cell_id_at_level(level: int | str) -> Column:
    return F.expr(
        f"shiftright(leaf, {BITS_PER_LEVEL} * greatest({LEVELS} - ({level}), 0))"
    )


def _build_cell_index(stations: DataFrame) -> DataFrame:
    """Return each non-empty cell with its station count, bounding box and up to 64 non-empty children."""
    stations_by_level = stations.withColumn(
        "level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS)))
    )
    return stations_by_level.groupBy(
        "level", _cell_id_at_level("level").alias("cell")
    ).agg(
        F.count("*").alias("size"),
        F.collect_set(_cell_id_at_level("level + 1")).alias("children"),
        *geo.bounding_box(),
    )


def _descend_level(
    frontier: DataFrame, key: str, cells: DataFrame, k: int
) -> DataFrame:
    """Expand each target's cells into their children and prune those that are too far away.

    ``sure_km`` is an upper bound on the distance from the target to its ``k``-th nearest station.
    """
    distance_window = Window.partitionBy(key).orderBy("far_km")
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_bound = F.col("near_km") <= F.col("sure_km") + geo.DISTANCE_TOLERANCE_KM
    return (
        frontier.select(
            key,
            "latitude",
            "longitude",
            *geo.AXES,
            "sure_km",
            F.explode("children").alias("cell"),
        )
        .join(cells, "cell")
        .withColumns(
            {
                "near_km": geo.min_distance_to_box_km(),
                "far_km": geo.max_distance_to_box_km(),
            }
        )
        .filter(within_bound)
        .withColumn(
            "enough_km",
            F.when(F.sum("size").over(distance_window) >= k, F.col("far_km")),
        )
        .withColumn("sure_km", F.least("sure_km", F.min("enough_km").over(full_window)))
        .filter(within_bound)
    )


def _top_n_per_group(df: DataFrame, n: int, per: list[str], by: list[str]) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def find_nearest_stations(
    targets: DataFrame, key: str, stations: DataFrame, k: int, leaf_size: int = 64
) -> DataFrame:
    """Return the ``k`` nearest stations for each target, breaking ties by ascending ``city``.

    Both inputs must have finite ``latitude`` and ``longitude``, and ``key`` must be unique among the targets.
    The result has ``key``, the station's columns and ``distance_km``. Traversal stops at the first level where
    no cell has more than ``leaf_size`` stations.
    """
    # Among stations with identical coordinates, only the first k by name can appear in the result.
    eligible = _top_n_per_group(stations, k, per=["latitude", "longitude"], by=["city"])
    indexed = materialize(
        eligible.withColumns(geo.cartesian_coordinates()).withColumn(
            "leaf", _leaf_cell_id()
        )
    )
    cells = materialize(_build_cell_index(indexed))
    max_cell_sizes = cells.groupBy("level").agg(F.max("size")).collect()
    depth = min(
        (level for level, size in max_cell_sizes if size <= leaf_size), default=LEVELS
    )

    top_cells = F.sequence(F.lit(2**BITS_PER_LEVEL), F.lit(2 * 2**BITS_PER_LEVEL - 1))
    frontier = targets.withColumns(
        geo.cartesian_coordinates()
        | {"sure_km": F.lit(math.inf), "children": top_cells}
    )
    for level in range(1, depth + 1):
        frontier = _descend_level(
            frontier, key, cells.filter(F.col("level") == level), k
        )

    pairs = frontier.alias("a").join(
        indexed.withColumn("cell", _cell_id_at_level(depth)).alias("b"), "cell"
    )
    distance = geo.great_circle_km("a", "b").alias("distance_km")
    candidates = pairs.select(
        key, *(f"b.{name}" for name in stations.columns), distance
    )
    return _top_n_per_group(candidates, k, per=[key], by=["distance_km", "city"])
