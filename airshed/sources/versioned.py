"""Versioned Parquet tables with atomic partition-level updates.

Spark's overwrite mode deletes before it writes, so a failure in between loses data. Here each write goes to a
new folder and is then committed with a numbered JSON manifest that maps each partition to its folders.
Unaffected partitions keep their folders and are neither read nor rewritten.
"""

from collections.abc import Callable, Collection, Container
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.functions.times import DAY, time_bucket
from airshed.session import create_local_df
from airshed.sources.files import Folder, ManagedFolders, VersionLog

# Sentinel period for rows without a timestamp; sorts after all other periods.
UNDATED = 2**39

# Partition ID = period + city bucket * stride, so consecutive periods in a bucket have consecutive IDs.
_BUCKET_STRIDE = 4 * UNDATED


def times_merged(folder: str) -> int:
    """Return a data folder's compaction level: how many times its rows have been merged with other folders."""
    return int(folder.partition("/")[0].partition("-")[2] or 0)


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``notes`` holds metadata committed with the data, such as the last applied batch ID."""

    number: int = 0
    schema: dict | None = None
    period_s: int | None = None
    buckets: int = 1
    folders: dict[int, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def folders_of(self, partitions: Container[int] | None = None) -> set[str]:
        return {
            name
            for partition, names in self.folders.items()
            if partitions is None or partition in partitions
            for name in names
        }


class VersionedTable:
    """A versioned Parquet table that supports one writer at a time.

    It is partitioned by ``time_column`` into periods of ``period_s`` seconds, optionally hash-bucketed by city.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str | None = None,
        period_s: int = DAY,
    ):
        self.spark = spark
        self.path = path
        self.time_column = time_column
        self.period_s = period_s
        self._versions = VersionLog(spark, f"{path}/versions")
        self._written = ManagedFolders(spark, path)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the current one. Version 0 is the table before its first write."""
        number = self._versions.last_number() if number is None else number
        if number == 0:
            return Version()
        manifest = self._versions.read(number)
        return Version(
            **manifest
            | {
                "folders": {
                    int(partition): names
                    for partition, names in manifest["folders"].items()
                }
            }
        )

    def exists(self) -> bool:
        return self._versions.holds(1)

    def _part(self, buckets: int) -> Column:
        period = F.lit(UNDATED)
        if self.time_column:
            period = F.coalesce(time_bucket(self.time_column, self.period_s), period)
        return (
            period
            if buckets == 1
            else period + F.pmod(F.xxhash64("city"), F.lit(buckets)) * _BUCKET_STRIDE
        )

    def part(self) -> Column:
        """Return an expression that computes each row's partition ID."""
        return self._part(self.version().buckets)

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct partition IDs of ``rows``. Their count is bounded by the time range and bucket count."""
        return {row[0] for row in rows.select(self.part()).distinct().collect()}

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions (all by default). Later writes do not affect it."""
        return self.read_folders(self.version().folders_of(partitions))

    def read_folders(self, names: Collection[str]) -> DataFrame:
        current = self.version()
        if current.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(current.schema)
        paths = [f"{self.path}/{name}" for name in sorted(names)]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _write(
        self, rows: DataFrame, buckets: int, compaction_level: int = 0
    ) -> dict[int, list[str]]:
        target = self._written.new_name(
            f"merged-{compaction_level}/" if compaction_level else "data/"
        )
        partitioned_df = rows.withColumn("part", self._part(buckets))
        if buckets > 1:
            # Rebalance to avoid every task writing a small file to every bucket.
            partitioned_df = partitioned_df.hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(f"{self.path}/{target}")
        names = Folder(self.spark, f"{self.path}/{target}").names()
        return {
            int(name.removeprefix("part=")): [f"{target}/{name}"]
            for name in names
            if name.startswith("part=")
        }

    def _switch(
        self,
        current: Version,
        rows: DataFrame,
        buckets: int,
        folders: dict,
        metadata: dict,
    ) -> None:
        if current.period_s not in (None, self.period_s):
            raise ValueError(
                f"{self.path} has periods of {current.period_s} s, not {self.period_s} s"
            )
        schema = rows.schema.jsonValue()
        new_version = Version(
            current.number + 1,
            schema,
            self.period_s,
            buckets,
            folders,
            current.notes | metadata,
        )
        self._versions.add(new_version.number, asdict(new_version))

    def replace(
        self,
        rows: DataFrame,
        partitions: Container[int] | None = None,
        buckets: int = 1,
        **metadata,
    ) -> None:
        """Atomically overwrite the given partitions or the whole table. ``buckets`` applies only to a full overwrite."""
        current = self.version()
        buckets = buckets if partitions is None else current.buckets
        folders = self._write(rows, buckets)
        if partitions is not None:
            if unexpected_partitions := [
                partition for partition in folders if partition not in partitions
            ]:
                raise ValueError(
                    f"rows fall in parts {sorted(unexpected_partitions)}, which are not being replaced"
                )
            folders |= {
                partition: names
                for partition, names in current.folders.items()
                if partition not in partitions
            }
        self._switch(current, rows, buckets, folders, metadata)

    def append(self, rows: DataFrame, **metadata) -> None:
        """Atomically append ``rows``."""
        current = self.version()
        new_folders = self._write(rows, current.buckets)
        updated_folders = {
            partition: current.folders.get(partition, []) + names
            for partition, names in new_folders.items()
        }
        self._switch(
            current, rows, current.buckets, current.folders | updated_folders, metadata
        )

    def merge_folders(
        self, names: Collection[str], reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically compact the given folders into one per partition, applying ``reduce_fn`` to their rows."""
        current = self.version()
        reduced_df = reduce_fn(self.read_folders(names))
        compacted_folders = self._write(
            reduced_df, current.buckets, max(map(times_merged, names)) + 1
        )
        folders = {
            partition: [name for name in existing_names if name not in names]
            + compacted_folders.get(partition, [])
            for partition, existing_names in current.folders.items()
        }
        self._switch(current, reduced_df, current.buckets, folders, {})

    def expire(self, keep_versions: int = 1) -> None:
        """Delete folders this instance wrote that no retained version references. Earlier runs' folders are kept."""
        if keep_versions < 1:
            raise ValueError("the current version cannot be expired")
        retained_versions = range(self._versions.last_number(), 0, -1)[:keep_versions]
        referenced_folders = {
            name
            for number in retained_versions
            for name in self.version(number).folders_of()
        }
        self._written.remove(
            spared={name.rpartition("/")[0] for name in referenced_folders}
        )

    def superseded_folders(self, start_version: int = 1) -> list[str]:
        """List folders referenced from ``start_version`` onward but not by the current version, for a retention job."""
        current = self.version()
        old_folders = {
            name
            for number in range(start_version, current.number)
            for name in self.version(number).folders_of()
        }
        return sorted(
            f"{self.path}/{name}" for name in old_folders - current.folders_of()
        )
