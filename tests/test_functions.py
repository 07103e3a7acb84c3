import hashlib
import json
import math
import random
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.functions import bands, exact, geo, json_text, keys, stats, times
from tests.awkward import (
    INVALID_MINUTE_TIMESTAMPS,
    INVALID_SECOND_TIMESTAMPS,
    INVALID_JSON_OBJECTS,
)
from tests.support import at, create_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over column ``v``, preserving input order."""

    def evaluate_expression(expression, data_type: str, inputs) -> list:
        df = create_df(spark, ({"v": value} for value in inputs), f"v {data_type}")
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


def test_timestamps_are_parsed_strictly_as_utc(evaluate):
    # The first timestamp falls in a DST gap in the session time zone.
    valid = ["2026-03-08T02:30", "2024-02-29T23:59", "1969-12-31T00:00"]
    invalid = [
        *INVALID_MINUTE_TIMESTAMPS,
        "0000-01-01T00:00",
        "+2026-06-01T10:00",
        "２026-06-01T10:00",
        "2026-06-01T10:60",
    ]
    assert evaluate(times.parse_minute_timestamp("v"), "string", valid + invalid) == [
        *map(at, valid),
        *[None] * len(invalid),
    ]
    second_timestamps = evaluate(
        times.parse_second_timestamp("v"),
        "string",
        ["2026-06-14T15:50:19Z", *INVALID_SECOND_TIMESTAMPS],
    )
    assert second_timestamps == [
        at("2026-06-14T15:50:19"),
        *[None] * len(INVALID_SECOND_TIMESTAMPS),
    ]


def test_calendar_columns_are_utc(evaluate):
    columns = F.struct(
        *(value.alias(name) for name, value in times.calendar_columns("v").items())
    )
    assert evaluate(
        columns, "timestamp", [at("2025-06-01T00:00"), at("1969-12-31T23:59:59")]
    ) == [
        {
            "date": "2025-06-01",
            "month": 6,
            "month_name": "Jun",
            "hour": 0,
            "weekday": "Sunday",
        },
        {
            "date": "1969-12-31",
            "month": 12,
            "month_name": "Dec",
            "hour": 23,
            "weekday": "Wednesday",
        },
    ]


def test_date_range_bounds_are_inclusive(evaluate):
    boundary_times = [
        "2025-11-30T23:59:59",
        "2025-12-01T00:00",
        "2025-12-02T23:59:59",
        "2025-12-03T00:00",
    ]
    in_range = times.within_days("v", date(2025, 12, 1), date(2025, 12, 2))
    assert evaluate(in_range, "timestamp", map(at, boundary_times)) == [
        False,
        True,
        True,
        False,
    ]


def test_aqi_bands_include_their_upper_bound(evaluate):
    expected = {
        None: "Unknown",
        -1: "Good",
        20: "Good",
        21: "Fair",
        40: "Fair",
        41: "Moderate",
        60: "Moderate",
    }
    expected |= {
        61: "Poor",
        80: "Poor",
        81: "Very poor",
        100: "Very poor",
        101: "Extremely poor",
    }
    assert evaluate(bands.aqi_category("v"), "int", expected) == list(expected.values())
    assert evaluate(bands.is_unhealthy("v"), "int", expected) == [
        "oor" in label for label in expected.values()
    ]


def test_temperature_bands_exclude_their_upper_bound(evaluate):
    expected = {
        -0.1: "Freezing",
        0: "Cold",
        9.9: "Cold",
        10: "Mild",
        20: "Warm",
        30: "Hot",
        None: "Unknown",
    }
    assert evaluate(bands.temperature_band("v"), "double", expected) == list(
        expected.values()
    )


def test_guideline_flags_are_never_null(evaluate):
    flags = evaluate(
        F.array(*bands.who_flags("v").values()), "double", [None, 5, 5.1, 15, 15.1]
    )
    assert flags == [
        [False, False],
        [False, False],
        [False, True],
        [False, True],
        [True, True],
    ]


def test_reading_id_hashes_city_and_utc_time(spark):
    rows = [
        {"city": "Åsby", "observed_at": at("2026-03-08T02:30:07")},
        {"observed_at": at("2026-03-08T02:30")},
    ]
    ids = (
        create_df(spark, rows, "city string, observed_at timestamp")
        .select(keys.reading_id())
        .collect()
    )
    assert [row[0] for row in ids] == [
        hashlib.md5("Åsby|2026-03-08 02:30:07+00".encode()).hexdigest(),
        None,
    ]


def test_is_json_object_accepts_only_a_single_well_formed_object(evaluate):
    # Synthetic inputs; the invalid ones are deliberately malformed.
    valid = [
        "{}",
        ' {"a": [1, {"b": "}"}], "a": 2}\r\n',
        json.dumps({"long": "x" * 100_000}),
    ]
    invalid = [
        None,
        *INVALID_JSON_OBJECTS,
        "{},{}",
        "{},null]",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\\x"}',
    ]
    invalid += [
        "{},null]}",
        "{},null] junk {}",
        '{},{"_end_of_text":"0"}]{}',
        "{},{}]}",
    ]
    assert evaluate(json_text.is_json_object("v"), "string", valid + invalid) == [
        True
    ] * 3 + [False] * len(invalid)


def test_is_json_object_matches_python_json_parser(evaluate):
    def parses_as_dict(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Mutate a synthetic document by inserting, replacing or deleting a character at each position.
    document = '{"a": {"b": -1.5e2, "c": "x\\n"}, "d": [null, {}]}'
    mutations = [
        document[:position] + replacement + document[position + replaced_length :]
        for position in range(len(document) + 1)
        for replacement in ["", *'{}[]",:\\ 0.']
        for replaced_length in (0, 1)
    ]
    assert evaluate(json_text.is_json_object("v"), "string", mutations) == list(
        map(parses_as_dict, mutations)
    )


def test_parse_finite_number_accepts_only_finite_decimals(evaluate):
    valid = {"12.5": 12.5, "-3": -3, "+.5": 0.5, "1E2": 100, " 7. ": 7}
    invalid = [
        None,
        "",
        "NaN",
        "-Infinity",
        "inf",
        "1e999",
        "1d",
        "2f",
        "0x1p3",
        "1,5",
        "true",
    ]
    numbers = evaluate(
        json_text.parse_finite_number(F.col("v")), "string", [*valid, *invalid]
    )
    assert numbers == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("halves", "mode"),
    [
        (exact.RoundingMode.AWAY_FROM_ZERO, ROUND_HALF_UP),
        (exact.RoundingMode.TO_EVEN, ROUND_HALF_EVEN),
    ],
)
@pytest.mark.parametrize("digits", [0, 1, 2])
def test_rounded_mean_matches_decimal_arithmetic(
    spark, scattered, halves, mode, digits
):
    rng = random.Random(digits)
    groups = [
        [1.005],
        [-2.675],
        [0.1, 0.2],
        [0.05, 1e-18],
        [0.05, 0.049999999999999996],
        [-0.001],
        [4e15, 2e15],
    ]
    groups += [
        [base, base + step]
        for base in (1e12, 1e13, -1e13, 1e14)
        for step in (0.25, 0.5, 1, 3)
    ]
    groups += [
        [rng.randint(-999, 999) / rng.choice([2, 20, 200]) for _ in range(size)]
        for size in [1, 2, 4] * 200
    ]
    rows = (
        {"group": group_id, "v": value}
        for group_id, values in enumerate(groups)
        for value in [*values, None]
    )
    partials_df = create_df(spark, rows, "group int, v double").select(
        "group", exact.to_exact_total("v").alias("v")
    )
    totals_df = partials_df.groupBy("group").agg(exact.add_up("v").alias("v"))

    with localcontext(prec=60):
        exact_means = [
            sum(Decimal(repr(value)) for value in values) / len(values)
            for values in groups
        ]
        expected = [
            float(mean.quantize(Decimal(1).scaleb(-digits), mode))
            for mean in exact_means
        ]
    actual = dict(
        totals_df.select("group", exact.rounded_mean("v", digits, halves)).collect()
    )
    assert [actual[group_id] for group_id in range(len(groups))] == expected


def test_rounded_mean_is_null_without_values_and_raises_on_out_of_range_values(spark):
    def compute_mean(*values):
        partials_df = create_df(
            spark, ({"v": value} for value in values), "v double"
        ).select(exact.to_exact_total("v").alias("v"))
        total_df = partials_df.agg(exact.add_up("v").alias("v"))
        return total_df.select(
            exact.rounded_mean("v", 1, exact.RoundingMode.TO_EVEN)
        ).first()[0]

    assert compute_mean() is None and compute_mean(None) is None
    for invalid_value in (math.inf, math.nan, -exact.MAX_MEASURE):
        with pytest.raises(Exception, match="too large to add exactly"):
            compute_mean(1.0, invalid_value)


def test_great_circle_distance_crosses_antimeridian_and_pole(spark):
    def make_point(latitude, longitude):
        return {"latitude": latitude, "longitude": longitude}

    point_pairs = [
        ((0, 179.5), (0, -179.5)),
        ((89.5, 0), (89.5, 180)),
        ((30, 10), (-30, -170)),
    ]
    point_type = "struct<latitude: double, longitude: double>"
    df = create_df(
        spark,
        ({"a": make_point(*a), "b": make_point(*b)} for a, b in point_pairs),
        f"a {point_type}, b {point_type}",
    )
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    distances = [row[0] for row in df.select(geo.great_circle_km("a", "b")).collect()]
    assert distances == pytest.approx(
        [km_per_degree, km_per_degree, 180 * km_per_degree]
    )


@pytest.mark.parametrize("third", ["free", "constant", "sum of the others"])
def test_least_squares_solves_only_full_rank_systems(spark, scattered, third):
    a, b, c, noise = np.random.default_rng(0).normal(size=(4, 200))
    c = {
        "free": c + 1e6,
        "constant": np.full(200, 0.1),
        "sum of the others": a + 0.3 * b,
    }[third]
    y = 2 * a - b + 0.5 * c + noise
    df = create_df(
        spark,
        (dict(zip("abcy", row)) for row in zip(a, b, c, y)),
        "a double, b double, c double, y double",
    )
    fit = (
        df.agg(stats.covariance_matrix("abcy").alias("m"))
        .select(stats.least_squares("m", 3))
        .first()[0]
    )

    if third == "free":
        coefficients, rss, *_ = np.linalg.lstsq(np.c_[a, b, c - 1e6, np.ones(200)], y)
        assert fit == pytest.approx([*coefficients[:3], rss[0] / 200], rel=1e-7)
    else:
        assert fit is None
