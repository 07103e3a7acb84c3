"""Validate the fitted models against brute-force solutions, known synthetic effects and held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airshed import schemas
from airshed.learning import (
    exceedance,
    forecast,
    imputation,
    rhythms,
    robust,
    seasons,
    weather_effects,
)
from airshed.queries import learning as queries
from airshed.queries.catalog import sql_of
from airshed.queries.learning import TEST_FROM
from airshed.sources.tables import read_table, table_path
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    make_history_row,
    collect_sorted_rows,
    run_sql,
)

TEST_START = at(TEST_FROM.isoformat())


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_history_pandas(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, "hourly_history"))


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def hours(spark, values, city: str = "A", start: str = "2025-06-01"):
    """Build a DataFrame of consecutive hourly readings for one synthetic city."""
    return create_df(
        spark,
        (
            make_history_row(city, at(start, hours=n), **row)
            for n, row in enumerate(values)
        ),
        schemas.HISTORY,
    )


def test_regression_matches_numpy(spark, data_dir):
    features = list(weather_effects.COEFFICIENTS.values())
    expected = []
    for country, country_pdf in (
        read_history_pandas(data_dir)
        .dropna(subset=[*features, "pm2_5"])
        .groupby("country", dropna=False)
    ):
        coefficients, rss, *_ = np.linalg.lstsq(
            np.c_[np.ones(len(country_pdf)), country_pdf[features]], country_pdf.pm2_5
        )
        expected.append(
            (
                None if pd.isna(country) else country,
                len(country_pdf),
                *coefficients,
                (rss[0] / len(country_pdf)) ** 0.5,
            )
        )
    assert_same_rows(queries.pm25_weather_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("count", "rain", "fits"), [(30, 1, True), (29, 1, False), (90, 0, False)]
)
def test_regression_requires_minimum_hours_and_varying_precipitation(
    spark, count, rain, fits
):
    values = (
        {
            "wind_speed_10m": n % 7,
            "temperature_2m": n % 5,
            "relative_humidity_2m": n,
            "precipitation": n % 2 * rain,
        }
        | {"pm2_5": 3 - n % 7}
        for n in range(count)
    )
    fit = weather_effects.pm25_weather_regression(hours(spark, values)).first()
    assert fit[2:] == (
        pytest.approx((3, -1, 0, 0, 0, 0), abs=1e-6) if fits else (None,) * 6
    )


def assert_huber_optimum(fit, wind: np.ndarray, pm25: np.ndarray) -> None:
    """Assert that the fit minimises the Huber loss. The loss is convex and smooth, so a zero gradient suffices."""
    residuals = pm25 - fit.intercept - fit.slope * wind
    clipped_residuals = np.clip(residuals, -5, 5)
    abs_residuals = np.abs(residuals)
    assert fit.pairs == len(wind)
    assert (
        clipped_residuals.mean(),
        (clipped_residuals * wind).mean(),
    ) == pytest.approx((0, 0), abs=1e-7)
    assert fit.mean_loss == pytest.approx(
        np.where(
            abs_residuals <= 5, abs_residuals**2 / 2, 5 * (abs_residuals - 2.5)
        ).mean()
    )


def test_robust_fit_minimises_huber_loss(spark, data_dir):
    pairs_pdf = run_sql(sql_of("daily_wind_pm25"), data_dir).to_pandas()
    assert_huber_optimum(
        queries.robust_wind_pm25_fit(spark, data_dir).first(),
        pairs_pdf.wind,
        pairs_pdf.pm25,
    )


def test_robust_fit_converges_when_all_initial_residuals_are_large(spark):
    wind = np.arange(12.0)
    pm25 = np.where(wind == 11, 1e6, 30 - wind)
    pairs_df = create_df(
        spark,
        ({"wind": x, "pm25": y} for x, y in zip(wind, pm25)),
        "wind double, pm25 double",
    )
    fit = robust.fit_robust_wind_pm25(pairs_df).first()
    assert_huber_optimum(fit, wind, pm25)
    assert fit.slope == pytest.approx(-1, abs=0.3)
    assert collect_sorted_rows(
        robust.fit_robust_wind_pm25(pairs_df.where("wind < 2"))
    ) == [(2, None, None, None, 0)]


def test_seasonal_adjustment_matches_full_least_squares_solution(spark, data_dir):
    history_pdf = read_history_pandas(data_dir).dropna(subset="pm2_5")
    city_dummies = pd.get_dummies(history_pdf.city)
    month_dummies = pd.get_dummies(history_pdf.observed_at.dt.month)
    city_levels, month_effects = np.split(
        np.linalg.lstsq(np.c_[city_dummies, month_dummies] * 1.0, history_pdf.pm2_5)[0],
        [city_dummies.shape[1]],
    )
    expected_pdf = (
        history_pdf.groupby("city")
        .pm2_5.agg(["count", "mean"])
        .assign(level=city_levels + month_effects.mean())
    )
    assert_same_rows(
        queries.season_adjusted_levels(spark, data_dir),
        list(expected_pdf.itertuples(name=None)),
    )


def test_seasonal_effects_have_minimum_norm_for_disconnected_months(spark):
    values = {
        ("A", 1): 10,
        ("A", 2): 20,
        ("B", 2): 50,
        ("C", 7): 5,
        ("C", 8): 7,
        ("D", 8): 9,
        ("E", 11): 3,
    }
    rows = (
        make_history_row(city, at(f"2026-{month:02}-01"), pm2_5=value)
        for (city, month), value in values.items()
    )
    levels_df = seasons.compute_seasonally_adjusted_levels(
        create_df(spark, rows, schemas.HISTORY)
    ).select("city", "adjusted_mean")
    assert_same_rows(
        levels_df, [("A", 15.0), ("B", 45.0), ("C", 6.0), ("D", 8.0), ("E", 3.0)]
    )


def test_weather_normalisation_removes_wind_effect_and_preserves_emission_change(spark):
    rng = np.random.default_rng(0)

    def simulate_month(start: str, mean_wind: float, emissions: float):
        wind = mean_wind * rng.lognormal(0, 0.5, 700)
        pm25 = emissions * (1 + wind) ** -0.6 * rng.lognormal(0, 0.2, 700)
        constant_weather = {"relative_humidity_2m": 50, "precipitation": 0.0}
        return hours(
            spark,
            (
                {"wind_speed_10m": w, "pm2_5": pm} | constant_weather
                for w, pm in zip(wind, pm25)
            ),
            start=start,
        )

    history_df = (
        simulate_month("2025-06-01", 8, 100)
        .union(simulate_month("2025-07-01", 24, 100))
        .union(simulate_month("2025-08-01", 8, 50))
    )
    baseline, windy, low_emission = (
        weather_effects.compute_weather_normalised_pm25(history_df)
        .orderBy("month_start")
        .collect()
    )
    assert (
        windy.raw_pm2_5 < 0.6 * baseline.raw_pm2_5
        and windy.weather_factor < 1 < baseline.weather_factor
    )
    assert windy.normalised_pm2_5 == pytest.approx(baseline.normalised_pm2_5, rel=0.05)
    assert low_emission.normalised_pm2_5 == pytest.approx(
        baseline.normalised_pm2_5 / 2, rel=0.05
    )


def test_weather_normalisation_covers_every_measured_month(spark, data_dir):
    history_pdf = read_history_pandas(data_dir).dropna(
        subset=[*weather_effects.COEFFICIENTS.values(), "pm2_5"]
    )
    monthly_pdf = to_pandas(queries.weather_normalised_pm25(spark, data_dir))
    assert (
        monthly_pdf.hours.sum() == len(history_pdf)
        and np.isfinite(monthly_pdf.normalised_pm2_5).all()
    )


class TestForecast:
    def test_covers_each_valid_day_with_valid_previous_day(self, spark, data_dir):
        history_pdf = read_history_pandas(data_dir)
        daily_groups = history_pdf.groupby(
            ["city", history_pdf.observed_at.dt.date]
        ).pm2_5
        daily_means = daily_groups.mean()[daily_groups.count() >= 18].to_dict()
        expected = [
            (city, day, daily_mean, daily_means[city, day - timedelta(1)])
            for (city, day), daily_mean in daily_means.items()
            if day >= TEST_FROM and (city, day - timedelta(1)) in daily_means
        ]
        forecasts_df = queries.next_day_pm25_forecast(spark, data_dir)
        assert_same_rows(forecasts_df.drop("forecast"), expected)
        assert all(
            0 <= value < np.inf
            for (value,) in collect_sorted_rows(forecasts_df, "forecast")
        )

    def test_outperforms_persistence_baseline(self, spark, large_dir):
        forecasts_df = queries.next_day_pm25_forecast(spark, large_dir)
        errors = forecast.compute_forecast_errors(forecasts_df).first()
        forecasts_pdf = to_pandas(forecasts_df)
        assert errors.forecast_rmse == pytest.approx(
            ((forecasts_pdf.forecast - forecasts_pdf.actual) ** 2).mean() ** 0.5
        )
        assert (
            errors.forecasts > 1000
            and errors.forecast_rmse < 0.85 * errors.baseline_rmse
        )

    def test_errors_are_reported_per_city(self, spark, awkward_dir):
        expected = [
            (
                city,
                len(city_pdf),
                *(
                    ((city_pdf[prediction_col] - city_pdf.actual) ** 2).mean() ** 0.5
                    for prediction_col in ("forecast", "baseline")
                ),
            )
            for city, city_pdf in to_pandas(
                queries.next_day_pm25_forecast(spark, awkward_dir)
            ).groupby("city")
        ]
        assert_same_rows(queries.forecast_errors(spark, awkward_dir), expected)

    def test_no_leakage_from_forecast_day_or_later(self, spark, sample_dir):
        history_df = read_table(spark, sample_dir, "hourly_history")
        cutoff = at("2026-04-15")
        factor = F.when(F.col("observed_at") >= cutoff, 3).otherwise(1)
        perturbed_df = history_df.withColumns(
            {name: F.col(name) * factor for name in ("pm2_5", "wind_speed_10m")}
        )
        before_df, after_df = (
            forecast.forecast_next_day_pm25(df, TEST_FROM)
            .where(F.col("day") <= cutoff.date())
            .drop("actual")
            for df in (history_df, perturbed_df)
        )
        assert_same_rows(after_df, before_df)

    def test_falls_back_to_baseline_without_training_data(self, spark):
        history_df = hours(
            spark,
            ({"pm2_5": level} for level in (7, -2, 4) for _ in range(24)),
            start="2026-03-01",
        )
        assert collect_sorted_rows(
            forecast.forecast_next_day_pm25(history_df, TEST_FROM),
            "baseline",
            "forecast",
        ) == [(-2, 0), (7, 7)]


class TestExceedance:
    def test_held_out_auc_exceeds_threshold(self, spark, large_dir):
        scored_pdf = to_pandas(queries.exceedance_classifier(spark, large_dir))
        positives = scored_pdf.exceeded.sum()
        negatives = (~scored_pdf.exceeded).sum()
        mann_whitney_u = (
            scored_pdf.probability.rank()[scored_pdf.exceeded].sum()
            - positives * (positives + 1) / 2
        )
        assert mann_whitney_u / (positives * negatives) > 0.75

    def test_scores_held_out_hours_without_air_quality_leakage(
        self, spark, awkward_dir
    ):
        history_df = read_table(spark, awkward_dir, "hourly_history")
        is_held_out = F.col("observed_at") >= TEST_START
        pollution_offset = 50 * is_held_out.cast("int")
        perturbed_df = history_df.withColumns(
            {name: F.col(name) + pollution_offset for name in schemas.HOURLY_AIR.names}
        )
        before_df, after_df = (
            exceedance.predict_exceedance(df, TEST_FROM)
            for df in (history_df, perturbed_df)
        )
        assert_same_rows(after_df.drop("exceeded"), before_df.drop("exceeded"))
        expected_df = (
            history_df.where(is_held_out)
            .select("city", "observed_at", (F.col("pm2_5") > 15).alias("over"))
            .dropna()
        )
        assert_same_rows(
            before_df.where("probability BETWEEN 0 AND 1").drop("probability"),
            expected_df,
        )

    @pytest.mark.parametrize("start", ["2026-02-28T22:00", "2026-03-01"])
    def test_probability_is_constant_without_both_training_classes(self, spark, start):
        history_df = hours(
            spark, ({"pm2_5": value} for value in (1, 2, 3, 40)), start=start
        )
        scored_df = exceedance.predict_exceedance(history_df, TEST_FROM)
        ((probability,),) = set(collect_sorted_rows(scored_df, "probability"))
        assert 0 <= probability <= 1


class TestImputation:
    def test_outperforms_mean_imputation(self, spark, large_dir):
        history_pdf = read_history_pandas(large_dir).dropna(
            subset=list(imputation.INDEX_BREAKPOINTS)
        )
        training_aqi = history_pdf[
            history_pdf.observed_at < TEST_START
        ].european_aqi.dropna()
        estimates_pdf = to_pandas(queries.impute_missing_aqi(spark, large_dir))
        assert len(estimates_pdf) == len(history_pdf) - len(training_aqi)
        mae = (estimates_pdf.european_aqi - estimates_pdf.estimated_aqi).abs().mean()
        assert (
            mae < 0.35 * (estimates_pdf.european_aqi - training_aqi.mean()).abs().mean()
        )

    def test_no_target_leakage(self, spark, awkward_dir):
        history_df = read_table(spark, awkward_dir, "hourly_history")
        masked_df = history_df.withColumn(
            "european_aqi",
            F.when(F.col("observed_at") < TEST_START, F.col("european_aqi")),
        )
        before_df, after_df = (
            imputation.impute_missing_aqi(df, TEST_FROM)
            for df in (history_df, masked_df)
        )
        assert_same_rows(
            after_df.drop("european_aqi"),
            before_df.drop("european_aqi").where("estimated_aqi >= 0"),
        )

    @pytest.mark.parametrize(("known", "estimate"), [([], None), ([33], 33.0)])
    def test_handles_zero_or_one_training_row(self, spark, known, estimate):
        values = (
            dict.fromkeys(imputation.INDEX_BREAKPOINTS, 12.3) | {"european_aqi": aqi}
            for aqi in [*known, None]
        )
        estimates_df = imputation.impute_missing_aqi(hours(spark, values), TEST_FROM)
        assert_same_rows(estimates_df.select("estimated_aqi"), [(estimate,)])


class TestRhythms:
    def test_profiles_match_pandas_and_clusters_converge(self, spark, data_dir):
        history_pdf = read_history_pandas(data_dir).dropna(
            subset=["pm2_5", "longitude"]
        )
        solar_hour = (
            np.floor(history_pdf.observed_at.dt.hour + history_pdf.longitude / 15 + 0.5)
            % 24
        )
        means_pdf = (
            history_pdf.groupby(["city", solar_hour]).pm2_5.mean().unstack().dropna()
        )
        result_pdf = to_pandas(
            queries.city_rhythm_clusters(spark, data_dir)
        ).sort_values("city")
        profiles = np.stack(result_pdf.profile)
        np.testing.assert_allclose(
            profiles, means_pdf.div(means_pdf.mean(axis=1), axis=0)
        )

        assert set(result_pdf.cluster) == {0, 1, 2, 3}
        centroids = np.stack(
            [
                profiles[result_pdf.cluster == cluster].mean(axis=0)
                for cluster in range(4)
            ]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        np.testing.assert_allclose(
            result_pdf.distance,
            distances[range(len(result_pdf)), result_pdf.cluster],
            atol=1e-9,
        )
        np.testing.assert_allclose(
            result_pdf.distance, distances.min(axis=1), atol=1e-7
        )
        assert (result_pdf.distance**2).sum() < 0.75 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()

    def test_cluster_count_does_not_exceed_distinct_profiles(self, spark):
        pm25_by_city = {
            "A": range(1, 25),
            "B": range(1, 25),
            "C": [5] * 24,
            "short": [5] * 23,
            "clean": [0] * 24,
        }
        rows = (
            make_history_row(city, at("2025-06-01", hours=hour), pm2_5=value)
            for city, values in pm25_by_city.items()
            for hour, value in enumerate(values)
        )
        clusters = dict(
            collect_sorted_rows(
                rhythms.cluster_diurnal_profiles(
                    create_df(spark, rows, schemas.HISTORY)
                ),
                "city",
                "cluster",
            )
        )
        assert (
            clusters.keys() == set("ABC")
            and clusters["A"] == clusters["B"] != clusters["C"]
        )

    def test_empty_cluster_is_reinitialised(self, spark):
        profiles_df = create_df(
            spark,
            ({"profile": [level] * 24} for level in (0, 1, 10)),
            "profile array<double>",
        )
        centroids = rhythms.fit_centroids(
            profiles_df, {0: np.array([[3.0] * 24, [99.0] * 24])}
        )
        assert sorted(centroids[:, 0]) == [0.5, 10]
