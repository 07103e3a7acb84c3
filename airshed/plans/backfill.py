"""Backfill the hourly history from captured archive API responses."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from airshed.analytics.coverage import profile_history, rows_per_city
from airshed.functions.times import within_days
from airshed.operators.archive import (
    summarize_fetches,
    keep_earliest_readings,
    match_endpoints,
    filter_usable_hours,
)
from airshed.operators.cities import join_city_attributes
from airshed.operators.history import enrich_history
from airshed.plans.landing import NothingFetched
from airshed.session import materialize, run_concurrently, scratch_space
from airshed.sources.city_files import read_city_config, read_city_directory
from airshed.sources.editions import Editions
from airshed.sources.history import StoredHistory
from airshed.sources.tables import write_and_read_back

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """The new edition's folder, history, validation summary and two stored reports."""

    folder: str
    history: DataFrame
    summary: Row
    rows_per_city: DataFrame
    skipped_fetches: DataFrame


def backfill_history(
    responses: DataFrame,
    city_list: str,
    directory_csv: str,
    home: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> BackfillResult:
    """Replace the :class:`StoredHistory` under ``home`` with a new edition that includes this run's reports.

    A failed fetch is reported and affects only its own hours. If there are no usable hours, this raises
    :class:`NothingFetched` and writes nothing. Any failure leaves the previous edition intact.
    """
    spark = responses.sparkSession
    config = read_city_config(spark, city_list)
    directory = read_city_directory(spark, directory_csv)

    with scratch_space(spark), Editions(spark, home).replacing() as folder:
        # Materialize so that response bodies are parsed once for both the history and the report.
        matched = materialize(match_endpoints(responses))
        usable_hours = filter_usable_hours(matched).filter(
            within_days("observed_at", first_day, last_day)
        )
        if (
            usable_hours.select("city")
            .distinct()
            .join(config, "city", "left_semi")
            .isEmpty()
        ):
            raise NothingFetched("no archive call gave a usable hour of a listed city")
        edition = StoredHistory(spark, folder)
        history = edition.write_ordered(
            enrich_history(
                join_city_attributes(
                    keep_earliest_readings(usable_hours), config, directory
                )
            )
        )

        is_used = F.col("outcome").isin("complete", "weather_only")
        summary, city_counts, skipped_fetches, _ = run_concurrently(
            spark,
            profile_history(history).first,
            lambda: write_and_read_back(
                rows_per_city(history), f"{folder}/rows_per_city"
            ),
            lambda: write_and_read_back(
                summarize_fetches(matched, config).filter(~is_used),
                f"{folder}/skipped_fetches",
            ),
            lambda: edition.write_copies(history),
        )
    log.info(
        "stored the history: %s",
        ", ".join(f"{name} {value}" for name, value in summary.asDict().items()),
    )
    log.info("the history, its rows per city and the skipped fetches are in %s", folder)
    return BackfillResult(folder, history, summary, city_counts, skipped_fetches)
