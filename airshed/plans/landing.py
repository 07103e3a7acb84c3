"""Ingestion jobs: write polls to the landing zone and quarantine lines that cannot be cleaned."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.cleaning import find_rejected_lines
from airshed.operators.polls import assemble_landing, find_skipped_polls
from airshed.session import cached, run_concurrently
from airshed.sources.landing import write_landing
from airshed.sources.tables import write_and_read_back

log = logging.getLogger(__name__)


class NothingFetched(RuntimeError):
    """No API call returned a usable response, so nothing was written."""


@dataclass(frozen=True)
class LandingResult:
    """Counts of records landed and records skipped because of unusable responses."""

    records: int
    skipped: int


def land_polls(
    responses: DataFrame, config: DataFrame, landing_folder: str, skipped_folder: str
) -> LandingResult:
    """Append usable polls to the landing folder and record each poll's skipped cities in ``skipped_folder``."""
    is_usable = F.col("skip_reason").isNull()
    with cached(assemble_landing(responses, config)) as polls:
        result = LandingResult(
            *polls.agg(F.count_if(is_usable), F.count_if(~is_usable)).first()
        )
        if not result.records:
            raise NothingFetched(
                f"no landing record: all {result.skipped} polls of a city were skipped"
            )
        run_concurrently(
            responses.sparkSession,
            lambda: write_landing(polls.filter(is_usable), landing_folder),
            lambda: find_skipped_polls(polls)
            .write.mode("append")
            .parquet(skipped_folder),
        )
    log.info(
        "landed %d records; %d skipped, see %s",
        result.records,
        result.skipped,
        skipped_folder,
    )
    return result


def quarantine_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write the unmodified rejected lines and their rejection reasons to a new folder and read them back."""
    return write_and_read_back(find_rejected_lines(lines), folder)
