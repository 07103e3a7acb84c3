"""Boundary tests for the analytics reports, with hand-calculated expected results."""

from datetime import date

import pytest

from airshed import schemas
from airshed.analytics import (
    anomalies,
    breakdowns,
    coverage,
    guidelines,
    ingestion,
    spatial,
)
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    make_history_row,
    make_landing_record,
    collect_sorted_rows,
)

# A 30-day block ends three hours after this, so the test series cross a block boundary.
START = "2025-12-07T21:00"
ABSENT = object()


def hour(offset: int):
    return at(START, hours=offset)


def make_hourly_series(
    measure: str, values: list, city: str = "A", first: int = 0, **overrides
) -> list[dict]:
    """Build consecutive hourly rows for a city, skipping hours whose value is ``ABSENT``."""
    indexed_values = enumerate(values, first)
    return [
        make_history_row(city, hour(n), **{measure: value}, **overrides)
        for n, value in indexed_values
        if value is not ABSENT
    ]


@pytest.fixture
def history(spark):
    return lambda *batches: create_df(
        spark, (row for batch in batches for row in batch), schemas.HISTORY
    )


def test_rolling_mean_requires_18_hours_and_exceedance_ignores_float_error(history):
    values = [15.000000000001] * 18 + [ABSENT] * 5 + [16.0, None, None]
    means = (
        guidelines.rolling_24h_pm25(history(make_hourly_series("pm2_5", values)))
        .orderBy("observed_at")
        .collect()
    )
    assert [
        (row.hours_present, row.mean_24h is None, row.exceeds) for row in means[16:]
    ] == [
        (17, True, False),
        (18, False, False),
        (19, False, True),
        (18, False, True),
        (17, True, False),
    ]


def test_episodes_split_on_gaps_and_nulls_but_not_at_midnight(history):
    values = [60, 61, 90, 90, 61, ABSENT, 70, 70, None, 70, 70, 70]
    assert collect_sorted_rows(
        guidelines.find_pollution_episodes(
            history(make_hourly_series("european_aqi", values))
        )
    ) == [
        ("A", hour(1), hour(4), 4, 90, hour(2), None),
        ("A", hour(9), hour(11), 3, 70, hour(9), None),
    ]


def test_worst_days_break_ties_by_earliest_date(history):
    rows = [
        make_history_row("A", at(f"2026-01-0{day}"), european_aqi=aqi)
        for day, aqi in enumerate([5, 9, 7, 7, None], 1)
    ]
    worst_days_df = guidelines.get_worst_days_per_city(history(rows), days=2)
    assert collect_sorted_rows(worst_days_df, "position", "day") == [
        (1, date(2026, 1, 2)),
        (2, date(2026, 1, 3)),
    ]


def test_interpolates_up_to_three_hours_and_reports_only_missing_rows_as_gaps(history):
    history_df = history(
        make_hourly_series(
            "pm2_5",
            [
                None,
                0.0,
                ABSENT,
                None,
                ABSENT,
                8.0,
                None,
                ABSENT,
                ABSENT,
                None,
                1.0,
                None,
            ],
        )
    )
    expected_interpolated = [
        ("A", hour(2), 2.0, False),
        ("A", hour(3), 4.0, True),
        ("A", hour(4), 6.0, False),
    ]
    assert (
        collect_sorted_rows(coverage.fill_short_gaps(history_df))
        == expected_interpolated
    )
    expected_gaps = [(hour(2), 1), (hour(4), 1), (hour(7), 2)]
    assert (
        collect_sorted_rows(
            coverage.find_history_gaps(history_df), "gap_start", "missing_hours"
        )
        == expected_gaps
    )


def test_stuck_runs_require_six_consecutive_hours_and_can_be_adjacent(history):
    values = [0.0] * 6 + [1.0] * 7 + [2.0] * 5 + [ABSENT] + [2.0] * 5 + [None] * 6
    stuck_df = anomalies.stuck_values(
        history(make_hourly_series("pm10", values)), ["pm10"]
    )
    assert collect_sorted_rows(stuck_df) == [
        ("A", "pm10", hour(0), hour(5), 6, 0.0),
        ("A", "pm10", hour(6), hour(12), 7, 1.0),
    ]


def test_stuck_runs_ignore_null_keys_and_duplicates(history):
    stuck_rows = make_hourly_series("pm10", [3.0] * 7)
    null_city_rows = make_hourly_series("pm10", [3.0] * 7, city=None)
    dirty_rows = [
        stuck_rows[0],
        make_history_row("A", None, pm10=4.0),
        *make_hourly_series("pm10", [5.0] * 3, city="B") * 2,
    ]
    stuck_df = anomalies.stuck_values(
        history(stuck_rows, null_city_rows, dirty_rows), ["pm10"]
    )
    assert collect_sorted_rows(stuck_df) == [("A", "pm10", hour(0), hour(6), 7, 3.0)]
    assert anomalies.stuck_values(history()).isEmpty()


def test_outliers_require_nonzero_median_absolute_deviation(history):
    history_df = history(
        make_hourly_series("pm2_5", [1.0, 2.0, 4.0, 33.0]),
        make_hourly_series("pm2_5", [5.0, 5.0, 5.0, 99.0], "Flat"),
    )
    assert_same_rows(
        anomalies.pm25_outliers(history_df),
        [("A", hour(3), 33.0, 3.0, 1.5, 0.6745 * 20)],
    )


def test_correlation_requires_three_pairs_and_is_stable_with_large_offset(history):
    rows = [
        make_history_row(
            "A",
            hour(n),
            temperature_2m=n,
            pm10=1e9 - n,
            pm2_5=0.1,
            ozone=n or None,
            wind_speed_10m=3.0,
        )
        for n in range(3)
    ]
    correlations_df = breakdowns.measure_correlations(history(rows))
    assert (
        correlations_df.count() == 35
        and correlations_df.filter("correlation IS NOT NULL").count() == 1
    )
    temperature_df = correlations_df.filter(
        "weather_measure = 'temperature_2m' AND pairs > 0"
    ).drop("country", "weather_measure")
    assert_same_rows(
        temperature_df, [("pm10", 3, -1.0), ("pm2_5", 3, None), ("ozone", 2, None)]
    )


@pytest.mark.parametrize(
    ("zone", "expected"),
    [
        ("Europe/Berlin", [("weekend", 2, 2)]),
        ("Asia/Kathmandu", [("weekend", 5, 1), ("weekend", 6, 1)]),
        ("ROC", [("weekend", 8, 1), ("weekend", 9, 1)]),
        ("PST", [("weekend", 0, 1), ("weekend", 1, 1)]),
    ],
)
def test_local_time_profile_at_end_of_european_dst(history, zone, expected):
    rows = [
        make_history_row("A", at("2025-10-26", hours=n), timezone=zone) for n in (0, 1)
    ]
    assert (
        collect_sorted_rows(
            breakdowns.compute_local_time_profile(history(rows)),
            "day_type",
            "local_hour",
            "hours",
        )
        == expected
    )


def test_grid_cell_is_named_after_most_populous_city(history):
    populations = {"A": None, "B": 5, "C": 9, "D": 9}
    rows = [
        make_history_row(city, hour(0), population=population, latitude=-0.5)
        for city, population in populations.items()
    ]
    assert collect_sorted_rows(
        spatial.build_pollution_map_grid(history(rows)),
        "lat_from",
        "cities",
        "largest_city",
    ) == [(-1, 4, "C")]


def test_neighbour_correlation_requires_48_shared_hours_within_50_km(history):
    rising_values = [float(n) for n in range(48)]
    history_df = history(
        make_hourly_series("pm2_5", rising_values),
        make_hourly_series("pm2_5", rising_values[::-1], "Near", latitude=50.449),
        make_hourly_series("pm2_5", rising_values, "Too far", latitude=49.55),
        make_hourly_series("pm2_5", rising_values, "Too late", first=1),
    )
    assert_same_rows(
        spatial.compute_neighbour_correlation(history_df).drop("distance_km"),
        [("A", "Near", 48, -1.0)],
    )


def test_smog_events_connect_adjacent_cities_and_days_but_split_on_clean_days(history):
    def make_day_rows(
        city: str, latitude: float | None, day: int, pm25: float = 20.0
    ) -> list[dict]:
        return make_hourly_series(
            "pm2_5", [pm25] * 18, city, first=3 + 24 * day, latitude=latitude
        )

    connected = [
        make_day_rows("West", 50.0, 0),
        make_day_rows("Middle", 50.4, 1, 30.0),
        make_day_rows("East", 50.8, 0),
        make_day_rows("East", 50.8, 2),
    ]
    disconnected = [
        make_day_rows("West", 50.0, 2, 15.0),
        make_day_rows("West", 50.0, 3),
        make_day_rows("Lost", None, 0),
        make_day_rows("Lost too", None, 0),
    ]
    assert collect_sorted_rows(
        spatial.find_regional_smog_events(history(*connected, *disconnected))
    ) == [
        (date(2025, 12, 8), "East", date(2025, 12, 10), 3, 4, 30.0),
        (date(2025, 12, 8), "Lost", date(2025, 12, 8), 1, 1, 20.0),
        (date(2025, 12, 8), "Lost too", date(2025, 12, 8), 1, 1, 20.0),
        (date(2025, 12, 11), "West", date(2025, 12, 11), 1, 1, 20.0),
    ]


def test_city_estimate_is_null_without_stations(spark, history):
    directory_df = create_df(
        spark,
        [{"line_no": 1, "city": "A", "latitude": 1, "longitude": 2}],
        schemas.CITY_DIRECTORY,
    )
    estimates_df = spatial.estimate_unmonitored_cities(
        directory_df, history(make_hourly_series("pm2_5", [None]))
    )
    assert collect_sorted_rows(estimates_df) == [(1, "A", 0, None, None, None)]


def test_air_readings_are_forward_filled_for_exactly_three_hours(spark):
    def make_record(minute: int, **values) -> dict:
        return make_landing_record(
            "A", f"{at(START, minutes=minute):%Y-%m-%dT%H:%M}", None, **values
        )

    records = [
        make_record(0),
        make_record(1, pm2_5=7.0),
        make_record(181, pm2_5=float("nan")),
        make_record(182),
    ]
    aligned_df = ingestion.align_air_readings(
        create_df(spark, records, schemas.LANDING_RECORD)
    ).orderBy("observed_at")
    assert aligned_df.select("pm2_5", "age_minutes").collect() == [
        (None, None),
        (7.0, 0),
        (7.0, 180),
        (None, None),
    ]
