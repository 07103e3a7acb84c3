"""Tests for the generic operators against brute-force results, with many partitions and broadcast joins disabled."""

import math
import random
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.geo import EARTH_RADIUS_KM
from airshed.functions.times import DAY, HOUR
from airshed.operators import proximity, timeline
from airshed.operators.components import label_components
from airshed.operators.history import order_columns
from airshed.operators.latest import get_latest_readings
from airshed.operators.nearest import find_nearest_stations
from airshed.operators.ranking import add_row_numbers
from tests.support import assert_same_rows, at, create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("scattered")

LOCATION_SCHEMA = "city string, latitude double, longitude double"


def test_deduplication_keeps_entire_latest_row_and_breaks_ties(spark):
    key = {"city": "A", "observed_at": at("2026-06-01")}
    rows = [
        key | {"ingested_at": None, "temperature_2m": 30.0, "pm10": 1.0},
        key
        | {"ingested_at": at("2026-06-01T00:01"), "temperature_2m": 20.0, "pm10": 2.0},
        key
        | {
            "ingested_at": at("2026-06-01T00:02"),
            "temperature_2m": 9.0,
            "pm10": 3.0,
            "country": "XA",
        },
        key
        | {
            "ingested_at": at("2026-06-01T00:02"),
            "temperature_2m": 9.0,
            "country": "XB",
        },
    ]
    latest_df = get_latest_readings(create_df(spark, rows * 2, schemas.READING))
    assert collect_sorted_rows(latest_df, "temperature_2m", "country", "pm10") == [
        (9.0, "XB", None)
    ]


@pytest.mark.parametrize("within", [None, "label"])
def test_row_numbers_are_consecutive_across_range_partitions(spark, within):
    rng = random.Random(1)
    rows = [
        {"label": rng.choice([None, "a", "a", "b"]), "score": rng.randrange(4), "id": i}
        for i in range(900)
    ]
    numbered_df = add_row_numbers(
        create_df(spark, rows, "label string, score int, id int"),
        [F.desc("score"), "id"],
        "n",
        within,
    )

    expected = []
    for label in {row.get(within) for row in rows}:
        sort_keys = sorted(
            (-row["score"], row["id"]) for row in rows if row.get(within) == label
        )
        expected += [
            (row_id, row_number) for row_number, (_, row_id) in enumerate(sort_keys, 1)
        ]
    assert len(numbered_df.inputFiles()) > 4
    assert collect_sorted_rows(numbered_df, "id", "n") == sorted(expected)


def test_known_columns_come_first(spark):
    df = create_df(spark, [], "extra int, pm10 int, another int, city int")
    assert order_columns(df).columns == ["city", "pm10", "extra", "another"]


class TestTimeline:
    """The test data includes a contiguous run spanning several full blocks, empty blocks and pre-epoch timestamps."""

    HOURS = sorted(
        {
            *random.Random(2).sample(range(-1500, 1500), 2000),
            *range(4000, 7000),
            12_000,
            12_239,
            12_240,
        }
    )

    @staticmethod
    def instant(hour: int):
        return at("1970-01-01", hours=hour)

    @pytest.fixture
    def points(self, spark):
        rows = (
            {"city": city, "observed_at": self.instant(hour), "n": 1}
            for city in "AB"
            for hour in self.HOURS
        )
        return create_df(spark, rows, "city string, observed_at timestamp, n int")

    @pytest.mark.parametrize("max_gap", [1, 3])
    def test_spells_are_merged_across_blocks(self, points, max_gap):
        spells = [[self.HOURS[0]]]
        for prev_hour, hour in pairwise(self.HOURS):
            if hour - prev_hour > max_gap:
                spells.append([])
            spells[-1].append(hour)
        expected = [
            (city, self.instant(s[0]), self.instant(s[-1]), len(s))
            for city in "AB"
            for s in spells
        ]
        assert_same_rows(
            timeline.find_spells(
                timeline.instants_to_spans(points), ["city"], max_gap * HOUR, n=F.sum
            ),
            expected,
        )

    def test_next_timestamp_is_found_across_large_gaps(self, points):
        pairs = list(pairwise([*map(self.instant, self.HOURS), None]))
        expected = [
            (city, timestamp, 1, next_timestamp)
            for city in "AB"
            for timestamp, next_timestamp in pairs
        ]
        assert_same_rows(
            timeline.with_next_timestamp(points, "observed_at", "next"), expected
        )

    def test_coverage_spans_contain_each_hour_once(self, points):
        hours = F.explode(
            F.sequence(*map(F.unix_seconds, ("started_at", "ended_at")), F.lit(HOUR))
        )
        covered_df = timeline.get_coverage_spans(points).select("city", hours)
        assert_same_rows(
            covered_df, [(city, hour * HOUR) for city in "AB" for hour in self.HOURS]
        )

    def test_lookback_window_spans_multiple_blocks(self, points):
        def build_rolling_columns(window):
            return {"n": F.sum("n").over(window.rangeBetween(-50 * HOUR, 0))}

        observed_hours = set(self.HOURS)
        counts = {
            hour: len(observed_hours.intersection(range(hour - 50, hour + 1)))
            for hour in observed_hours
        }
        expected = [
            (city, self.instant(hour), count)
            for city in "AB"
            for hour, count in counts.items()
        ]
        assert_same_rows(
            timeline.with_lookback_columns(
                points, 50 * HOUR, build_rolling_columns, block_s=DAY
            ),
            expected,
        )


def test_connected_components_of_chain_star_ring_and_isolated_nodes(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("airshed.operators.components.LINKS_PER_TASK", 200)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    names = [f"n{node_id}" for node_id in random.Random(3).sample(range(10_000), 1500)]
    chain = names[:700]
    star = names[700:1400]
    ring = names[1400:1490]
    isolated = names[1490:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring + ring),
        (isolated[0], isolated[0]),
    ]

    nodes_df = create_df(
        spark,
        ({"name": name, "group": name} for name in names),
        "name string, group string",
    )
    edges_df = create_df(
        spark, ({"a": a, "b": b} for a, b in edges), "a string, b string"
    )
    labelled_df = label_components(nodes_df, "group", edges_df)
    components = [
        members
        for _, members in labelled_df.groupBy("group")
        .agg(F.collect_list("name"))
        .collect()
    ]
    assert sorted(map(sorted, components)) == sorted(
        map(sorted, [chain, star, ring, *([name] for name in isolated)])
    )


class TestProximity:
    @staticmethod
    def places(seed: int, count: int) -> list[dict]:
        """Generate locations at the pole, on the antimeridian, on grid edges, in a dense cluster and at one point."""
        rng = random.Random(seed)
        clusters = [
            (89.5, 0, 0.5, 180),
            (0, 180, 1, 1),
            (0, 0, 1, 1),
            (48, 9, 1e-4, 1e-4),
            (-33, 151, 0, 0),
        ]
        return [
            {
                "city": f"c{i}",
                "latitude": latitude + rng.uniform(-1, 1) * lat_spread,
                "longitude": (longitude + rng.uniform(-1, 1) * lon_spread + 180) % 360
                - 180,
            }
            for i, (latitude, longitude, lat_spread, lon_spread) in enumerate(
                rng.choices(clusters, k=count)
            )
        ]

    @staticmethod
    def km(a: dict, b: dict) -> float:
        def to_unit_vector(location):
            lat = math.radians(location["latitude"])
            lon = math.radians(location["longitude"])
            return (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )

        return (
            2
            * EARTH_RADIUS_KM
            * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
        )

    def test_finds_all_pairs_within_radius(self, spark):
        locations = self.places(4, 300)
        all_pairs = [
            (*sorted([a["city"], b["city"]]), self.km(a, b))
            for a, b in combinations(locations, 2)
        ]
        pairs_df = proximity.find_pairs_within_radius(
            create_df(spark, locations, LOCATION_SCHEMA), 50
        )
        assert_same_rows(pairs_df, [pair for pair in all_pairs if pair[2] <= 50])

    def test_cells_are_connected_iff_a_point_pair_is_within_radius_and_one_day(
        self, spark
    ):
        dated_locations = [
            location | {"day": date(2026, 1, 1) + timedelta(n % 6)}
            for n, location in enumerate(self.places(5, 400))
        ]
        points_df = proximity.with_fine_cell(
            create_df(spark, dated_locations, f"{LOCATION_SCHEMA}, day date"), 50
        )
        expected = set()
        for a, b in combinations(
            sorted(
                (row.asDict() for row in points_df.collect()),
                key=lambda row: row["cell"],
            ),
            2,
        ):
            assert a["cell"] != b["cell"] or self.km(a, b) <= 50
            if (
                a["cell"] != b["cell"]
                and self.km(a, b) <= 50
                and abs((a["day"] - b["day"]).days) <= 1
            ):
                expected.add((a["cell"], a["day"], b["cell"], b["day"]))
        assert_same_rows(proximity.find_connected_cells(points_df, 50), list(expected))

    @pytest.mark.parametrize(("station_count", "leaf_size"), [(400, 4), (2, 64)])
    def test_nearest_stations_are_exact_at_any_distance(
        self, spark, station_count, leaf_size
    ):
        stations = self.places(6, station_count)
        remote_targets = [
            {"city": f"far{n}", "latitude": -89.0 + 9 * n, "longitude": -100.0}
            for n in range(20)
        ]
        targets = self.places(7, 60) + remote_targets
        expected = [
            (target["city"], station["city"], self.km(target, station))
            for target in targets
            for station in sorted(
                stations,
                key=lambda station: (self.km(target, station), station["city"]),
            )[:3]
        ]
        targets_df = create_df(spark, targets, LOCATION_SCHEMA).withColumnRenamed(
            "city", "target"
        )
        nearest_df = find_nearest_stations(
            targets_df,
            "target",
            create_df(spark, stations, LOCATION_SCHEMA),
            3,
            leaf_size,
        )
        assert_same_rows(nearest_df.select("target", "city", "distance_km"), expected)
