"""Exact great-circle radius searches, implemented as equi-joins on grid cells.

Inputs must have finite ``latitude`` and ``longitude`` columns.
"""

import math
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.geo import (
    AXES,
    DISTANCE_TOLERANCE_KM,
    bounding_box,
    cartesian_coordinates,
    chord_km,
    great_circle_km,
    min_distance_to_box_km,
)
from airshed.functions.literals import typed_literal

# A cell ID packs three grid coordinates into one integer, so neighbouring IDs differ by fixed offsets.
_AXIS_STRIDES = (2**40, 2**20, 1)


def grid_cell(side_km: float) -> Column:
    """Return the ID of the cubic grid cell of side ``side_km`` that contains the point ``x``, ``y``, ``z``."""
    return sum(
        F.floor(F.col(axis) / side_km) * stride
        for axis, stride in zip(AXES, _AXIS_STRIDES)
    )


def _neighbour_offsets(radius_cells: int) -> list[int]:
    displacements = product(range(-radius_cells, radius_cells + 1), repeat=len(AXES))
    return [
        sum(delta * stride for delta, stride in zip(deltas, _AXIS_STRIDES))
        for deltas in displacements
    ]


def _explode_constants(values: Iterable[int]) -> Column:
    return F.explode(typed_literal(list(values), "array<bigint>"))


def find_pairs_within_radius(
    cities: DataFrame, radius_km: float, num_salts: int = 16
) -> DataFrame:
    """Return ``city_a``, ``city_b`` and ``distance_km`` for each unique city pair at most ``radius_km`` apart.

    Each city is compared only with cities in its 27-cell neighbourhood. Cells are salted across
    ``num_salts`` join keys to reduce skew.
    """
    side_km = max(chord_km(radius_km), 0.1) + DISTANCE_TOLERANCE_KM
    gridded = cities.withColumns(cartesian_coordinates()).withColumn(
        "cell", grid_cell(side_km)
    )
    left = gridded.withColumn(
        "offset", _explode_constants(_neighbour_offsets(1))
    ).withColumns(
        {
            "cell": F.col("cell") + F.col("offset"),
            "salt": F.pmod(F.xxhash64("city"), F.lit(num_salts)),
        }
    )
    right = gridded.withColumn("salt", _explode_constants(range(num_salts)))
    return (
        left.alias("a")
        .join(right.alias("b"), ["cell", "salt"])
        .select(
            F.col("a.city").alias("city_a"),
            F.col("b.city").alias("city_b"),
            great_circle_km("a", "b").alias("distance_km"),
        )
        .filter(
            (F.col("city_a") < F.col("city_b")) & (F.col("distance_km") <= radius_km)
        )
    )


def with_fine_cell(points: DataFrame, radius_km: float) -> DataFrame:
    """Add ``cell``, using a grid fine enough that any two points in a cell are within ``radius_km``."""
    side_km = (chord_km(radius_km) - DISTANCE_TOLERANCE_KM) / math.sqrt(len(AXES))
    return points.withColumns(cartesian_coordinates()).withColumn(
        "cell", grid_cell(side_km)
    )


def assign_pair_tiles(
    cities: DataFrame, radius_km: float, tile_cities: int
) -> DataFrame:
    """Partition the city pairs within ``radius_km`` into tiles and return each city's tiles for both pair sides.

    Cities in a grid cell are hashed into blocks of about ``tile_cities``, and a tile is a pair of blocks. A city is
    replicated to at most one tile per neighbour, and to ``tile_cities`` times fewer in dense areas.
    """
    gridded = cities.withColumns(cartesian_coordinates()).select(
        "city", grid_cell(max(2 * radius_km, 0.1)).alias("cell")
    )
    block_counts = gridded.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_cities).alias("blocks")
    )
    block = F.struct("cell", F.pmod(F.xxhash64("city"), "blocks").alias("salt"))
    city_blocks = gridded.join(block_counts, "cell").select("city", block)
    pairs = find_pairs_within_radius(cities, radius_km).join(
        city_blocks.toDF("city_a", "a"), "city_a"
    )
    pairs = pairs.join(city_blocks.toDF("city_b", "b"), "city_b").withColumn(
        "tile", F.struct("a", "b")
    )
    sides = ("city_a", "city_b")
    tile_aggs = (
        F.collect_set(F.when(F.col("side") == side, F.col("tile"))).alias(
            f"{side}_tiles"
        )
        for side in sides
    )
    return (
        pairs.unpivot("tile", list(sides), "side", "city")
        .groupBy("city")
        .agg(*tile_aggs)
    )


def find_connected_cells(
    points: DataFrame, radius_km: float, sites_per_key: int = 256
) -> DataFrame:
    """Find pairs of distinct fine-grid cells with points within ``radius_km`` on the same or consecutive days.

    Takes dated points from :func:`with_fine_cell` and returns ``cell``, ``day``, ``other_cell`` and
    ``other_day``.
    """
    matched_sites = find_sites_near_other_cells(points, radius_km, sites_per_key)
    return matched_sites.select("cell", "day", "other_cell", "other_day").distinct()


def find_sites_near_other_cells(
    points: DataFrame, radius_km: float, sites_per_key: int
) -> DataFrame:
    """Return each dated site with every ``other_cell`` and ``other_day`` that has a site within ``radius_km``.

    Only sites within the radius of the other cell's bounding box are compared. Dense cells are salted to about
    ``sites_per_key`` sites per join key. One match is enough, so a semi-join avoids enumerating site pairs.
    """
    sites = (
        points.select("cell", "day", "latitude", "longitude", *AXES).dropna().distinct()
    )
    num_salts = F.ceil(F.count("*") / sites_per_key).alias("salts")
    cells = (
        sites.drop("day")
        .distinct()
        .groupBy("cell")
        .agg(F.struct(*bounding_box()).alias("box"), num_salts)
    )
    cell_pairs = (
        cells.withColumn(
            "offset",
            _explode_constants(
                offset for offset in _neighbour_offsets(2) if offset > 0
            ),
        )
        .withColumn("other_cell", F.col("cell") + F.col("offset"))
        .join(cells.drop("salts").toDF("other_cell", "other_box"), "other_cell")
    )

    def get_candidate_sites(cell_col: str, box_col: str) -> DataFrame:
        candidates = (
            sites.withColumnRenamed("cell", cell_col)
            .join(cell_pairs, cell_col)
            .select("*", f"{box_col}.*")
        )
        return candidates.filter(
            min_distance_to_box_km() <= chord_km(radius_km) + DISTANCE_TOLERANCE_KM
        )

    left = get_candidate_sites("cell", "other_box").withColumn(
        "salt", F.pmod(F.xxhash64(*AXES), "salts")
    )
    left = left.withColumn(
        "other_day",
        F.explode(F.array(*(F.date_add("day", offset) for offset in (-1, 0, 1)))),
    )
    right = get_candidate_sites("other_cell", "box").withColumnRenamed(
        "day", "other_day"
    )
    right = right.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    key_conditions = [
        F.col(f"a.{key}") == F.col(f"b.{key}")
        for key in ("cell", "other_cell", "other_day", "salt")
    ]
    is_within_radius = great_circle_km("a", "b") <= radius_km
    return left.alias("a").join(
        right.alias("b"), [*key_conditions, is_within_radius], "left_semi"
    )
