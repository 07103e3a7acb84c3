"""End-to-end live pipeline, from captured API responses to validated marts, to be scheduled every few minutes."""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airshed.functions.times import MINUTE
from airshed.operators.checks import Relations
from airshed.plans.landing import land_polls
from airshed.plans.warehouse import (
    CITIES,
    MODEL_CHECKS,
    RAW,
    ChecksFailedError,
    check_models,
    load_cities,
    load_raw,
    materialize_models,
    register_relations,
)
from airshed.sources.city_files import read_city_config
from airshed.sources.files import Folder
from airshed.sources.landing import stream_landing
from airshed.sources.warehouse import Warehouse
from airshed.streaming.cleaning import LandingCleaner

log = logging.getLogger(__name__)

STEPS = ("land", "clean", "load-readings", "load-directory", "build-models", "check")


@dataclass(frozen=True)
class LiveResult:
    """The published relations by name, the data quality report, and whether all checks passed."""

    relations: Relations
    report: DataFrame
    passed: bool


@dataclass(frozen=True)
class LiveRun:
    """The live pipeline, operating on the folders under ``home``.

    Every step is safe to retry: polls landed twice are deduplicated, the cleaner resumes from its checkpoint,
    and later steps overwrite their output. To recover from an interruption, rerun the pipeline.
    ``directory`` is a CSV path or a DataFrame. ``lease_s`` is how long a killed run's lock blocks other runs.
    """

    home: str
    warehouse: Warehouse
    city_list: str | None = None
    directory: DataFrame | str | None = None
    retries: int = 1
    retry_delay_s: float = MINUTE
    lease_s: float = 10 * MINUTE

    def run(
        self, responses: DataFrame | None = None, steps: Collection[str] = STEPS
    ) -> LiveResult | None:
        """Run the selected steps (all six by default) in order. Return a result only if ``check`` is included.

        A step that exhausts its retries aborts the run; failed checks only set ``passed`` to false. ``responses`` and
        the city list are required only for ``land``, and the directory only for ``load-directory``.
        """
        if unknown_steps := set(steps) - set(STEPS):
            raise ValueError(
                f"there is no step {', '.join(sorted(unknown_steps))}; choose from {', '.join(STEPS)}"
            )
        with Folder(self.warehouse.spark, f"{self.home}/lock").lock(
            self.lease_s
        ) as ensure_lock_held:

            def run_step(name: str, action: Callable, *args):
                if name not in steps:
                    return None
                for retries_left in range(self.retries, -1, -1):
                    ensure_lock_held()
                    log.info("step %s", name)
                    try:
                        return action(*args)
                    except Exception:
                        if not retries_left:
                            raise
                        log.exception("step %s failed and will be tried again", name)
                        time.sleep(self.retry_delay_s)

            run_step("land", self.land, responses)
            run_step("clean", self.clean)
            run_step("load-readings", self.load_readings)
            run_step("load-directory", self.load_directory)
            relations = run_step("build-models", self.build_models)
            return run_step("check", self.check, relations)

    def land(self, responses: DataFrame) -> None:
        config = read_city_config(self.warehouse.spark, self.city_list)
        land_polls(responses, config, f"{self.home}/landing", f"{self.home}/skipped")

    def clean(self) -> None:
        spark = self.warehouse.spark
        cleaner = LandingCleaner(
            spark, f"{self.home}/cleaner", f"{self.home}/processed"
        )
        cleaner.catch_up(stream_landing(spark, f"{self.home}/landing"))

    def load_readings(self) -> None:
        load_raw(self.warehouse, f"{self.home}/processed")

    def load_directory(self) -> None:
        load_cities(self.warehouse, self.directory)

    def build_models(self) -> Relations:
        return materialize_models(
            self.warehouse, self.warehouse.table(RAW), self.warehouse.table(CITIES)
        )

    def check(self, relations: Relations | None = None) -> LiveResult:
        """Run the data quality checks on ``relations``, defaulting to those stored in the warehouse."""
        relations = relations or register_relations(self.warehouse)
        if missing := {check.relation for check in MODEL_CHECKS} - set(relations):
            raise FileNotFoundError(
                f"{self.warehouse.folder} does not hold {', '.join(sorted(missing))} yet"
            )
        try:
            return LiveResult(relations, check_models(relations), passed=True)
        except ChecksFailedError as error:
            log.error("%s", error)
            return LiveResult(relations, error.report, passed=False)
