"""Incremental table updates whose cost scales with the changed data rather than the table size."""

from collections import Counter
from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.times import HOUR, time_bucket
from airshed.operators.latest import get_latest_readings
from airshed.session import cached, materialize
from airshed.sources.versioned import VersionedTable, times_merged

Transform = Callable[[DataFrame], DataFrame]

# Maximum number of folders per compaction tier in a partition. Exceeding it triggers compaction of that tier.
MAX_APPENDS = 7


def merge_into(
    table: VersionedTable, rows: DataFrame, reduce_fn: Transform, **metadata
) -> None:
    """Merge ``rows`` into a small table with the same schema, keeping one row per key.

    ``reduce_fn`` returns one row per key and must give the same result whether it is applied to all rows at
    once or to its own partial results, as max and sum do.
    """
    if not table.exists():
        table.replace(reduce_fn(rows), **metadata)
        return
    with cached(reduce_fn(rows)) as changes:
        partitions = table.parts_of(changes)
        table.replace(
            reduce_fn(table.read(partitions).unionByName(changes)),
            partitions,
            **metadata,
        )


def _select_folders_to_compact(folders: list[str]) -> list[str]:
    tier_counts = Counter(map(times_merged, folders))
    return [name for name in folders if tier_counts[times_merged(name)] > MAX_APPENDS]


def append_to(
    table: VersionedTable,
    rows: DataFrame,
    reduce_fn: Transform = lambda rows: rows,
    **metadata,
) -> None:
    """Append already reduced ``rows``, avoiding the partition rewrite of :func:`merge_into`.

    Keys may then repeat across a partition's folders; :func:`read_reduced` merges them on read. Compaction is
    tiered, so both the folder count and the rewrites per row grow logarithmically with the number of appends.
    """
    table.append(rows, **metadata)
    while to_compact := {
        name
        for names in table.version().folders.values()
        for name in _select_folders_to_compact(names)
    }:
        table.merge_folders(to_compact, reduce_fn)


def read_reduced(
    table: VersionedTable,
    reduce_fn: Transform,
    partitions: Container[int] | None = None,
) -> DataFrame:
    """Read an appended table as one row per key. Partitions stored in a single folder need no shuffle."""
    version = table.version()
    unmerged = version.folders_of(partitions) - {
        names[0] for names in version.folders.values() if len(names) == 1
    }
    compacted = table.read_folders(version.folders_of(partitions) - unmerged)
    return (
        compacted.unionByName(reduce_fn(table.read_folders(unmerged)))
        if unmerged
        else compacted
    )


def init_upsert_table(table: VersionedTable, rows: DataFrame, buckets: int = 1) -> None:
    """Overwrite the table with ``rows``, adding the tracking columns that :func:`upsert` maintains."""
    table.replace(
        rows.withColumns({"action": F.lit("kept"), "revision": F.lit(0)}),
        buckets=buckets,
    )


def upsert(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    update_condition: Column,
) -> DataFrame:
    """Insert new keys and update existing rows where ``update_condition`` holds for the structs ``old`` and ``new``.

    ``rows`` must have one row per key. Returns the whole table, with this merge's outcome for each row in
    ``action``: ``inserted``, ``updated`` or ``kept``.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNotNull() & update_condition, "updated")
        .otherwise("kept")
    )
    with cached(rows):
        partitions = table.parts_of(rows)
        merged = (
            table.read(partitions)
            .select(*keys, F.struct(*value_cols).alias("old"))
            .join(
                rows.select(*keys, F.struct(*value_cols).alias("new")),
                list(keys),
                "full",
            )
            .withColumn("action", action)
            .withColumn(
                "winner",
                F.when(F.col("action") == "kept", F.col("old")).otherwise(F.col("new")),
            )
            .select(
                *(name if name in keys else f"winner.{name}" for name in rows.columns),
                "action",
            )
        )
        revision = table.version().number + 1
        table.replace(merged.withColumn("revision", F.lit(revision)), partitions)
    # Partitions that this merge did not rewrite still hold the actions of an earlier merge.
    latest_action = F.when(F.col("revision") == revision, F.col("action")).otherwise(
        "kept"
    )
    return table.read().withColumn("action", latest_action).drop("revision")


def _keep_latest_revisions(rows: DataFrame) -> DataFrame:
    revision_rank = F.rank().over(
        Window.partitionBy("city", "slot").orderBy(F.desc("revision"))
    )
    return (
        rows.withColumn("_age", revision_rank).filter(F.col("_age") == 1).drop("_age")
    )


@dataclass(frozen=True)
class SlotTable:
    """A table of rows by city and time slot, each tagged with the table version (``revision``) that appended it.

    ``current`` selects the current rows: by default, those of the latest revision for each city and slot.
    The table's partition period must be a multiple of the slot length.
    """

    table: VersionedTable
    slot_s: int
    current: Transform = _keep_latest_revisions

    @classmethod
    def of_readings(cls, table: VersionedTable) -> "SlotTable":
        """Create a slot table of live readings that keeps the latest ingestion regardless of arrival order."""
        return cls(
            table,
            HOUR,
            lambda versions: get_latest_readings(versions, revision=F.max("revision")),
        )

    def add(self, rows: DataFrame, **metadata) -> None:
        revision = F.lit(self.table.version().number + 1)
        versioned = rows.withColumns(
            {
                "slot": time_bucket(self.table.time_column, self.slot_s),
                "revision": revision,
            }
        )
        append_to(self.table, versioned, self.current, **metadata)

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        return read_reduced(self.table, self.current, partitions).drop(
            "slot", "revision"
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the ``city`` and ``slot`` of each row added after ``version``. Only newer folders are read."""
        folders = (
            self.table.version().folders_of() - self.table.version(version).folders_of()
        )
        return (
            self.table.read_folders(folders)
            .filter(F.col("revision") > version)
            .select("city", "slot")
        )

    def read_slots(self, requested: DataFrame, width: int = 1) -> DataFrame:
        """Read the current rows in the aligned ``width``-slot window holding each requested ``city`` and ``slot``."""
        window_id = F.floor(F.col("slot") / width).alias("_run")
        requested = materialize(requested.select("city", window_id).distinct())
        # The slot count is bounded by the time range. Filtering on the slots lets the scan skip other hours' files.
        slots = [
            row[0] * width + i
            for row in requested.select("_run").distinct().collect()
            for i in range(width)
        ]
        stored = self.table.read(
            {slot * self.slot_s // self.table.period_s for slot in slots}
        )
        rows = (
            stored.filter(F.col("slot").isin(slots))
            .select("*", window_id)
            .join(requested, ["city", "_run"], "left_semi")
        )
        return self.current(rows.select(stored.columns)).drop("slot", "revision")

    def follow(self, source: "SlotTable", transform: Transform) -> None:
        """Recompute each city's slots for which the finer-grained ``source`` has changed since the last call.

        Aggregates are recomputed rather than adjusted, since a corrected maximum cannot be derived from the old one.
        Each write checkpoints the source version, so the next call catches up after an interrupted run.
        """
        source_version = source.table.version().number
        if self.table.exists():
            changes = source.changes_since(self.table.version().notes["reflects"])
            self.add(
                transform(source.read_slots(changes, self.slot_s // source.slot_s)),
                reflects=source_version,
            )
        else:
            self.add(transform(source.read()), reflects=source_version)
