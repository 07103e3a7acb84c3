"""Write the dashboard tables and exports for a selection of the history."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.analytics import panels, trend
from airshed.analytics.coverage import filter_domains, get_month_order
from airshed.functions.times import DAY
from airshed.operators.history import (
    Selection,
    filter_readings,
    prepare_for_reporting,
    build_outline,
)
from airshed.schemas import METRICS
from airshed.session import materialize, run_concurrently, scratch_space
from airshed.sources.csv_files import read_csv, write_csv
from airshed.sources.files import new_timestamped_subfolder
from airshed.sources.tables import write_and_read_back

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dashboard:
    """Result of a refresh: the output folder, a single row of headline metrics, filter options and panels by name."""

    folder: str
    headline: DataFrame
    filter_domains: DataFrame
    panels: dict[str, DataFrame]


def refresh_dashboard(
    history: DataFrame,
    folder: str,
    selection: Selection = Selection(),
    metric: str = METRICS[0],
    outline: DataFrame | None = None,
) -> Dashboard:
    """Write the headline metrics, filter options and panels as Parquet. Panels are skipped if no rows match.

    Each refresh writes to a timestamped subfolder, so panels from different selections never mix. The selection
    is aggregated once by city and day, and all panels except the hourly matrix derive from that. Given the
    ``outline`` of a stored history, only the selected rows are read, and ``history`` only needs to contain those.
    """
    if metric not in METRICS:
        raise ValueError(
            f"unknown metric {metric!r}; choose one of {', '.join(METRICS)}"
        )
    output_folder = new_timestamped_subfolder(folder)
    with scratch_space(history.sparkSession):
        tables = _write_tables(history, output_folder, selection, metric, outline)
    return Dashboard(
        output_folder, tables.pop("headline"), tables.pop("filter_domains"), tables
    )


def _write_tables(
    history: DataFrame,
    output_folder: str,
    selection: Selection,
    metric: str,
    outline: DataFrame | None,
) -> dict[str, DataFrame]:
    if outline is None and selection != Selection():
        outline = materialize(build_outline(history))
    hourly_aggs = panels.to_partial_aggregates(
        filter_readings(history, selection, outline), {metric, "european_aqi", "pm2_5"}
    )
    daily_aggs = materialize(
        panels.merge_partial_aggregates(
            hourly_aggs, *panels.CITY_KEYS, "day", "aqi_category"
        )
    )
    if outline is None:
        outline = daily_aggs.withColumn(
            "observed_at", F.timestamp_seconds(F.unix_date("day").cast("long") * DAY)
        )
    tables = {}

    def write_table(name: str, df: DataFrame) -> DataFrame:
        tables[name] = write_and_read_back(df, f"{output_folder}/{name}")
        return tables[name]

    def write_hour_month_matrix() -> None:
        month_names = [
            month.month_name
            for month in get_month_order(outline).orderBy("position").collect()
        ]
        write_table(
            "hour_month_matrix",
            panels.hour_month_matrix(hourly_aggs, [metric], month_names),
        )

    def write_wind_panels() -> None:
        wind_pm25 = write_table("daily_wind_pm25", panels.daily_wind_pm25(daily_aggs))
        write_table("wind_pm25_fit", trend.wind_pm25_fit(wind_pm25))
        write_table("wind_pm25_trend", trend.wind_pm25_trend(wind_pm25))

    write_jobs = [
        lambda: write_table("headline", panels.headline(daily_aggs)),
        lambda: write_table(
            "filter_domains", filter_domains(outline, selection.countries)
        ),
    ]
    if daily_aggs.isEmpty():
        log.warning("nothing in the history matches %s", selection)
    else:
        write_jobs += [
            write_hour_month_matrix,
            write_wind_panels,
            lambda: write_table(
                "city_ranking", panels.city_ranking(daily_aggs, [metric])
            ),
            lambda: write_table("category_mix", panels.category_mix(daily_aggs)),
            lambda: write_table(
                "daily_series", panels.daily_series(daily_aggs, [metric])
            ),
            lambda: write_table(
                "population_exposure", panels.population_exposure(daily_aggs)
            ),
        ]
    run_concurrently(history.sparkSession, *write_jobs)
    return tables


def export_filtered(
    history: DataFrame,
    selection: Selection,
    folder: str,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Write the selected rows as CSV to a new folder and read them back."""
    with scratch_space(history.sparkSession):
        export_df = prepare_for_reporting(filter_readings(history, selection, outline))
        write_csv(export_df, folder)
    return read_csv(history.sparkSession, folder, export_df.schema)
