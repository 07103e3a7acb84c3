"""Tests for reports on small synthetic datasets with hand-computed expected values."""

import hashlib
from datetime import date, timedelta

import pytest

from airshed import schemas
from airshed.queries.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    at,
    make_history_row,
    collect_sorted_rows,
    write_tables,
)

NOON = "2026-01-01T12:00"
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def make_reading(
    city: str = "A", minute: int = 0, lag_s: int | None = 0, **overrides
) -> dict:
    ingested_at = None if lag_s is None else at(NOON, minutes=minute, seconds=lag_s)
    key = {"city": city, "observed_at": at(NOON, minutes=minute)}
    return key | {"ingested_at": ingested_at, "temperature_2m": 10.0} | overrides


def hour(city: str, day: int = 0, clock: int = 0, **overrides) -> dict:
    return make_history_row(city, at("2026-01-01", days=day, hours=clock), **overrides)


def test_endpoint_health_counts_each_call_in_first_matching_category(report):
    valid_body = '{"current": {}}'
    ingested_at = "2026-01-01T12:59:59Z"
    calls = [
        ("A", None, valid_body),
        ("A", 400, valid_body),
        (None, 200, "{"),
        ("B", 399, None),
        ("C", 200, '{"current": 1}'),
    ]
    calls = [(*call, ingested_at) for call in [*calls, ("C", 200, valid_body)]] + [
        ("C", 200, valid_body, "noon")
    ]
    rows = [
        dict(zip(("city", "status", "body", "ingested_at"), call), endpoint="weather")
        for call in calls
    ]
    health_df = report("endpoint_health", poll_responses=rows)
    assert_same_rows(
        health_df,
        [
            ("weather", at(NOON), 6, 1, 1, 2, 1, 1, 2),
            ("weather", None, 1, 0, 0, 0, 0, 1, 0),
        ],
    )


def test_freshness_lag_uses_earliest_ingestion(report):
    lags = [(0, 9000), (0, -5), (15, 3600), (30, 3601), (45, 10), (60, None)]
    rows = [
        *(make_reading("A", minute, lag) for minute, lag in lags),
        make_reading("B", 0, None),
    ]
    freshness_df = report("ingestion_freshness", processed_readings=rows)
    assert collect_sorted_rows(freshness_df) == [
        ("A", 5, 1, 10, 3601, 3601, 0),
        ("B", 1, 0, None, None, None, 3600),
    ]


def test_only_measure_changes_count_as_revisions(report):
    revised = [
        make_reading(lag_s=5),
        make_reading(lag_s=None),
        make_reading(european_aqi=7),
        make_reading(lag_s=9, temperature_2m=11.0),
    ]
    relabelled = [
        make_reading("B"),
        make_reading("B", country="XB", aqi_category="Good"),
    ]
    revisions_df = report("reading_revisions", processed_readings=revised + relabelled)
    assert collect_sorted_rows(revisions_df) == [
        ("A", at(NOON), 3, 4, at(NOON), at(NOON, seconds=9), 10.0, 11.0, 7, 7)
    ]


def test_reconciliation_compares_latest_on_the_hour_readings_with_history(report):
    live = [
        make_reading(temperature_2m=99.0),
        make_reading(lag_s=1, temperature_2m=13.0, pm2_5=4.0),
        make_reading("B"),
    ]
    live += [
        make_reading(minute=15),
        make_reading(minute=60, temperature_2m=9.0),
        make_reading(minute=120),
        make_reading("C", minute=1),
    ]
    history = [hour("A", clock=12, pm2_5=6.5), hour("A", clock=13, pm2_5=1.0)]
    reconciled_df = report(
        "reconcile_live_history", processed_readings=live, hourly_history=history
    )
    assert collect_sorted_rows(reconciled_df) == [
        ("A", 3, 2, 2.0, 1, 2.5),
        ("B", 1, 0, None, 0, None),
    ]


def test_daily_exceedance_requires_eighteen_hours_and_mean_above_guideline(report):
    days = [(0, 18, 15.0), (1, 18, 16.0), (2, 17, 99.0), (31, 1, None)]
    history = [
        hour("A", day, hour_of_day, pm2_5=pm25)
        for day, hour_count, pm25 in days
        for hour_of_day in range(hour_count)
    ]
    monthly_df = report("who_daily_exceedance", hourly_history=history)
    assert collect_sorted_rows(monthly_df) == [
        ("A", JANUARY, 2, 1, 16.0, 35),
        ("A", FEBRUARY, 0, 0, None, 0),
    ]


def test_annual_exposure_is_weighted_by_population_not_hour_count(report):
    history = [
        hour("A", pm2_5=4.0),
        hour("A", 1, pm2_5=6.0),
        hour("B", pm2_5=9.0, population=3000),
    ]
    history += [
        hour("C", pm2_5=50.0, population=0),
        hour("D"),
        hour("E", pm2_5=1.0, country=None),
    ]
    exposure_df = report("who_annual_exposure", hourly_history=history)
    assert_same_rows(
        exposure_df, [("XA", 2, 4000, 8.0, 3000, 75.0), (None, 1, 1000, 1.0, 0, 0.0)]
    )


def test_ozone_window_requires_six_hours_and_is_assigned_to_its_end_date(report):
    history = [
        hour("A", clock=hour_of_day, ozone=100.0) for hour_of_day in range(17, 24)
    ] + [hour("A", 1, ozone=108.0)]
    peaks_df = report("ozone_daily_peak", hourly_history=history)
    assert collect_sorted_rows(peaks_df) == [
        ("A", JANUARY, 2, 100.0, False),
        ("A", date(2026, 1, 2), 1, 101.0, True),
    ]


def test_kpi_rollup_has_six_levels_and_separates_null_country_from_total(report):
    history = [
        hour("A", european_aqi=61, pm2_5=15.1),
        hour("A", 31),
        hour("B", european_aqi=60, country_name=None),
    ]
    poor_aqi_kpis = (1, 1, 61.0, 100.0, 1)
    null_aqi_kpis = (1, 1, None, 0.0, 0)
    combined_kpis = (2, 1, 61.0, 50.0, 1)
    null_country_kpis = (1, 1, 60.0, 0.0, 0)
    expected = [
        ("all", None, None, None, 3, 2, 60.5, 100 / 3, 1),
        ("month", None, None, JANUARY, 2, 2, 60.5, 50.0, 1),
        ("month", None, None, FEBRUARY, *null_aqi_kpis),
    ]
    for level, city_a, city_b in (("country", None, None), ("city", "A", "B")):
        expected += [
            (level, "Aldrovia", city_a, None, *combined_kpis),
            (level, None, city_b, None, *null_country_kpis),
            (f"{level}_month", "Aldrovia", city_a, JANUARY, *poor_aqi_kpis),
            (f"{level}_month", "Aldrovia", city_a, FEBRUARY, *null_aqi_kpis),
            (f"{level}_month", None, city_b, JANUARY, *null_country_kpis),
        ]
    assert_same_rows(report("kpi_rollup", hourly_history=history), expected)


def test_weather_bins_include_lower_bound_and_group_nulls_separately(report):
    history = [
        hour("A", wind_speed_10m=5.0, precipitation=0.1, pm2_5=2.0, european_aqi=61),
        hour("B", wind_speed_10m=9.9, precipitation=3.0, pm2_5=5.0, ozone=8.0),
        hour("C", temperature_2m=-0.1, wind_speed_10m=4.9, precipitation=0.0),
        hour("D", temperature_2m=30.0),
    ]
    assert collect_sorted_rows(
        report("pollution_by_weather", hourly_history=history)
    ) == [
        ("Freezing", 0, False, 1, None, None, 0.0),
        ("Hot", None, None, 1, None, None, 0.0),
        ("Mild", 5, True, 2, 3.5, 8.0, 50.0),
    ]


def test_scatter_sample_keeps_fifty_points_per_country_with_sampling_weights(report):
    history = [hour("A", day, wind_speed_10m=1.0, pm2_5=2.0) for day in range(75)]
    history += [
        hour("B", country=None, wind_speed_10m=3.0),
        hour("B", clock=1, country=None, pm2_5=4.0),
        hour("C"),
    ]
    days = [JANUARY + timedelta(days=day) for day in range(75)]
    days.sort(key=lambda day: hashlib.md5(f"A|{day}".encode()).hexdigest())
    expected = [
        (None, "B", JANUARY, 3.0, 4.0, 1.0),
        *(("XA", "A", day, 1.0, 2.0, 1.5) for day in days[:50]),
    ]
    assert_same_rows(report("scatter_sample", hourly_history=history), expected)


def test_regression_is_fitted_per_city_and_null_for_insufficient_data(report):
    points_by_city = {
        "A": [(1, 1), (2, 3), (3, 2)],
        "flat": [(1, 4), (2, 4), (3, 4)],
        "calm": [(1, 1), (1, 2), (1, 3)],
    }
    history = [
        hour(city, day, wind_speed_10m=float(wind), pm2_5=float(pm25))
        for city, points in (points_by_city | {"few": [(1, 1), (2, 2)]}).items()
        for day, (wind, pm25) in enumerate(points)
    ]
    null_fit = (None, None, None)
    expected = [
        ("A", 3, 0.5, 0.5, 1.0),
        ("flat", 3, None, 0.0, 4.0),
        ("calm", 3, *null_fit),
        ("few", 2, *null_fit),
    ]
    assert_same_rows(report("wind_pm25_fit_by_city", hourly_history=history), expected)


def test_city_config_audit_reports_all_issues_per_entry(report):
    config_entries = [("A", "XA"), ("A", "XB"), (" a", "XA"), ("B", "XB"), (None, None)]
    directory_entries = [
        ("A", "XA", 5),
        ("B", "XB", 7),
        ("B", "XC", None),
        (None, None, 1),
    ]
    config = [
        dict(zip(("entry_no", "city", "country"), (entry_no, *entry)))
        for entry_no, entry in enumerate(config_entries)
    ]
    directory = [
        dict(zip(("line_no", "city", "country", "population"), (line_no, *entry)))
        for line_no, entry in enumerate(directory_entries)
    ]
    assert collect_sorted_rows(
        report("city_list_audit", city_config=config, city_directory=directory),
        "entry_no",
        "issue",
    ) == [
        *((1, issue) for issue in ("repeated", "wrong_country")),
        *((2, issue) for issue in ("spelling", "unlisted")),
        *((3, issue) for issue in ("ambiguous", "no_population")),
        (4, "unlisted"),
    ]


def test_filter_domains_sort_by_code_point_and_span_full_history(report):
    history = [
        hour("b", 1),
        hour("Z", 1),
        hour("Z", 2, country_name=None),
        hour("C", 0, country_name="Elsewhere"),
    ]
    assert collect_sorted_rows(report("filter_domains", hourly_history=history)) == [
        ("city", "Z", 1),
        ("city", "b", 2),
        ("country", "Aldrovia", 1),
        ("country", "Elsewhere", 2),
        ("first_day", "2026-01-01", 1),
        ("last_day", "2026-01-03", 1),
    ]


def test_union_matches_columns_by_name_and_keeps_duplicates(report):
    live_row = make_reading(european_aqi=7, aqi_category="Good")
    history_row = hour("A", clock=12, european_aqi=2**40)
    union_df = report(
        "union_live_and_history",
        processed_readings=[live_row, live_row],
        hourly_history=[history_row],
    )
    assert set(union_df.columns) == {
        "source",
        *schemas.READING.names,
        *schemas.HISTORY.names,
    }
    assert collect_sorted_rows(
        union_df, "source", "observed_at", "european_aqi", "aqi_category", "population"
    ) == [
        ("history", at(NOON), 2**40, None, 1000),
        *[("live", at(NOON), 7, "Good", None)] * 2,
    ]


def test_aqi_label_check_reports_mismatched_categories(report):
    aqi_labels = [
        (20, "Good"),
        (21, "Good"),
        (None, "Unknown"),
        (None, "Fair"),
        (101, "extremely poor"),
        (5, None),
    ]
    rows = [
        make_reading(european_aqi=aqi, aqi_category=label) for aqi, label in aqi_labels
    ]
    mismatched_df = report("check_aqi_labels", processed_readings=rows).select(
        "european_aqi", "expected_category"
    )
    assert_same_rows(
        mismatched_df, [(21, "Fair"), (None, "Unknown"), (101, "Extremely poor")]
    )


def test_range_check_reports_each_out_of_range_measure(report):
    rows = [
        make_reading(relative_humidity_2m=100, pm10=0.0),
        make_reading("B", relative_humidity_2m=101, pm10=-99.0),
    ]
    violations = collect_sorted_rows(
        report("check_value_ranges", processed_readings=rows),
        "city",
        "column_name",
        "value",
    )
    assert violations == [("B", "pm10", -99.0), ("B", "relative_humidity_2m", 101.0)]
