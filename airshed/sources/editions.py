"""Atomic full overwrites of output datasets."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from airshed.sources.files import VersionLog, new_timestamped_subfolder


class Editions:
    """Stores each edition (full snapshot) in its own folder under ``path`` and commits it once fully written."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._log = VersionLog(spark, f"{path}/versions")

    def exists(self) -> bool:
        return self._log.holds(1)

    def current(self) -> str:
        """Return the folder of the latest committed edition."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return f"{self.path}/{self._log.read(self._log.last_number())['folder']}"

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new folder and commit it as the current edition if the block succeeds."""
        next_version = self._log.last_number() + 1
        subfolder = new_timestamped_subfolder("editions")
        yield f"{self.path}/{subfolder}"
        self._log.add(next_version, {"folder": subfolder})
