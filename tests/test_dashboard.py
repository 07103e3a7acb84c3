import os
from datetime import date

import pytest

from airshed import schemas
from airshed.analytics import panels, trend
from airshed.operators.history import Selection, filter_readings
from airshed.plans.dashboard import refresh_dashboard
from airshed.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    make_history_row,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def history(spark):
    """Return seven hourly readings, few enough to calculate every panel by hand."""
    readings = [
        ("A", 1_000_000, "2025-06-01T00:00", 2.0, 20.0, 70),
        ("A", 1_000_000, "2025-06-01T01:00", 4.0, 16.0, 61),
        ("A", 1_000_000, "2025-06-02T00:00", 6.0, 15.0, 40),
        ("A", 1_000_000, "2026-01-01T00:00", 8.0, None, None),
        ("B", 5000, "2025-06-01T00:00", 9.0, 12.0, 20),
        ("B", 5000, "2026-01-01T01:00", 1.0, 20.0, 101),
        ("C", None, "2025-06-01T00:00", 12.0, 9.0, 10),
    ]
    rows = [
        make_history_row(
            city,
            at(time),
            population=population,
            wind_speed_10m=wind,
            pm2_5=pm25,
            european_aqi=aqi,
        )
        for city, population, time, wind, pm25, aqi in readings
    ]
    rows[4]["country_name"] = "Brenmarch"
    rows[5]["country_name"] = "Brenmarch"
    return create_df(spark, rows, schemas.HISTORY)


def test_panels_match_hand_calculated_values(history, tmp_path):
    dashboard = refresh_dashboard(history, str(tmp_path))
    panel_dfs = dashboard.panels
    assert_same_rows(
        dashboard.headline, [(7, 3, 302 / 6, 300 / 7, 3, "B", 60.5, "A", 57.0)]
    )
    assert collect_sorted_rows(
        panel_dfs["city_ranking"], "position", "city", "value", "readings"
    ) == [
        (1, "B", 60.5, 2),
        (2, "A", 57.0, 4),
    ]
    assert panel_dfs["hour_month_matrix"].columns == ["metric", "hour", "Jun", "Jan"]
    assert collect_sorted_rows(panel_dfs["hour_month_matrix"].drop("metric")) == [
        (0, 35.0, None),
        (1, 61.0, 101.0),
    ]
    assert collect_sorted_rows(
        panel_dfs["category_mix"].filter("city = 'A'"), "aqi_category", "share"
    ) == [
        ("Fair", 25.0),
        ("Poor", 50.0),
        ("Unknown", 25.0),
    ]
    assert collect_sorted_rows(panel_dfs["population_exposure"].drop("population")) == [
        ("A", 4, 2, 50.0, 500.0, 1, 1),
        ("B", 2, 1, 50.0, 2.0, 2, 2),
    ]
    assert collect_sorted_rows(
        panel_dfs["daily_series"].filter("city = 'A'"), "value"
    ) == [(None,), (40.0,), (65.5,)]
    assert panel_dfs["daily_wind_pm25"].count() == 5
    assert_same_rows(panel_dfs["wind_pm25_fit"], [(5, -1.0, -1.0, 21.0)])
    assert_same_rows(
        panel_dfs["wind_pm25_trend"],
        [(n, 1 + 11 * n / 49, 20 - 11 * n / 49) for n in range(50)],
    )


def test_panels_from_shared_summary_match_panels_from_hourly_rows(
    spark, awkward_dir, tmp_path
):
    history_df = read_table(spark, awkward_dir, "hourly_history")
    selection = Selection(
        countries=["Aldrovia", "Brenmarch"],
        first_day=date(2025, 11, 1),
        last_day=date(2026, 3, 1),
    )
    panel_dfs = refresh_dashboard(history_df, str(tmp_path), selection, "ozone").panels
    hourly_df = panels.to_partial_aggregates(filter_readings(history_df, selection))
    assert_same_rows(
        panel_dfs["city_ranking"], panels.city_ranking(hourly_df, ["ozone"])
    )
    assert_same_rows(
        panel_dfs["daily_series"], panels.daily_series(hourly_df, ["ozone"])
    )
    for name in ("category_mix", "population_exposure", "daily_wind_pm25"):
        assert_same_rows(panel_dfs[name], getattr(panels, name)(hourly_df))


def test_empty_selection_is_logged_and_produces_no_panels(history, tmp_path, caplog):
    dashboard = refresh_dashboard(history, str(tmp_path), Selection(cities=[]))
    assert collect_sorted_rows(dashboard.headline) == [
        (0, 0, None, None, 0, None, None, None, None)
    ]
    assert not dashboard.panels and sorted(os.listdir(dashboard.folder)) == [
        "filter_domains",
        "headline",
    ]
    assert "nothing in the history matches" in caplog.text


def test_rejects_unknown_metric(history, tmp_path):
    with pytest.raises(ValueError, match="pollen"):
        refresh_dashboard(history, str(tmp_path), metric="pollen")


@pytest.mark.parametrize(
    ("selection", "cities"),
    [
        (Selection(), "AAAABBC"),
        (Selection(countries=[]), ""),
        (Selection(countries=["Brenmarch"]), "BB"),
        (Selection(countries=["Aldrovia"], cities=["B", "C"]), "C"),
        (Selection(first_day=date(2025, 6, 2), last_day=date(2026, 1, 1)), "AAB"),
        (Selection(first_day=date(2026, 1, 1)), "AAAABBC"),
    ],
)
def test_filter_readings_applies_selection(history, selection, cities):
    assert (
        "".join(
            city
            for (city,) in collect_sorted_rows(
                filter_readings(history, selection), "city"
            )
        )
        == cities
    )


@pytest.mark.parametrize(
    ("pairs", "fit"),
    [
        ([(1, 5), (2, 6)], (2, None, None, None)),
        ([(0.3, 5), (0.1 + 0.2, 6), (0.3, 7)], (3, None, None, None)),
        ([(1, 0.3), (2, 0.1 + 0.2), (4, 0.3)], (3, None, 0.0, 0.3)),
    ],
)
def test_degenerate_fits(spark, pairs, fit):
    pairs = create_df(
        spark,
        ({"wind": wind, "pm25": pm25} for wind, pm25 in pairs),
        "wind double, pm25 double",
    )
    assert_same_rows(trend.wind_pm25_fit(pairs), [fit])
    assert trend.wind_pm25_trend(pairs).count() == (0 if fit[2] is None else 50)
