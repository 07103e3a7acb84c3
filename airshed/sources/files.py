"""Utilities for small metadata files, such as locks and version logs, on any Hadoop-compatible file system."""

import json
import logging
import threading
import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Container, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Number of renewals per lease duration.
_HEARTBEATS_PER_LEASE = 4


class AlreadyRunning(RuntimeError):
    """Raised when another run holds the lock."""


def new_timestamped_subfolder(folder: str) -> str:
    """Return a timestamped path under ``folder``. These paths sort chronologically."""
    return f"{folder}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"


class Folder:
    """A folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """List the entry names, fetched from the JVM as one string to avoid a Py4J call per entry."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._root)
        )
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{joined_paths[1:-1]}".split(f",{self.uri()}/")[1:]

    def entries(self) -> dict[str, float]:
        """Map each entry name to its modification time in epoch seconds."""
        statuses = self._fs.listStatus(self._root) if self.exists() else []
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self._fs.create(self._child(name), True)) as stream:
            stream.write(bytearray(content))

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_bytes(temp_name, text.encode())
        if self.holds(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def lock(self, lease_s: float) -> Iterator[Callable[[], None]]:
        """Hold an exclusive lock for the block, and yield a function that raises if another run has acquired it.

        Each run writes its own lock file before checking for others, so at least one of two concurrent runs
        detects the conflict. A heartbeat thread renews the lease until the block exits. A lock file left by a
        killed run expires after ``lease_s`` seconds.
        """
        lock_file = f"run-{uuid.uuid4().hex}"
        stop_event = threading.Event()

        def check_lock() -> None:
            for name, modified_at in self.entries().items():
                if name != lock_file and time.time() - modified_at < lease_s:
                    raise AlreadyRunning(f"{self.path} is locked by {name}")

        def renew_lease() -> None:
            while not stop_event.wait(lease_s / _HEARTBEATS_PER_LEASE):
                try:
                    self.write_bytes(lock_file, b"")
                except Py4JJavaError:
                    log.exception("could not renew the lease on %s", self.path)

        heartbeat = threading.Thread(target=renew_lease, daemon=True)
        self.write_bytes(lock_file, b"")
        heartbeat.start()
        try:
            check_lock()
            yield check_lock
        finally:
            stop_event.set()
            heartbeat.join()
            self._fs.delete(self._child(lock_file), False)


class ManagedFolders:
    """Allocates unique folder names under ``parent``. An instance can delete only the folders it allocated."""

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.parent = parent
        self._names: set[str] = set()

    def new_name(self, prefix: str) -> str:
        name = f"{prefix}{uuid.uuid4().hex}"
        self._names.add(name)
        return name

    def remove(self, spared: Container[str] = ()) -> None:
        if to_delete := {name for name in self._names if name not in spared}:
            parent = Folder(self.spark, self.parent)
            for name in to_delete:
                parent._fs.delete(parent._child(name), True)
            self._names -= to_delete


class VersionLog:
    """A commit log of atomically written JSON files, numbered from 1. The highest number is the current version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def holds(self, version: int) -> bool:
        return self._folder.holds(f"{version}.json")

    def last_number(self) -> int:
        # Versions are contiguous, so an exponential search finds the latest without listing the folder.
        bound = 1
        while self.holds(bound):
            bound *= 2
        return bisect_left(
            range(1, bound),
            True,
            lo=bound // 2,
            key=lambda version: not self.holds(version),
        )

    def read(self, version: int) -> dict:
        return json.loads(self._folder.read_text(f"{version}.json"))

    def add(self, version: int, entry: dict) -> None:
        self._folder.publish_text(f"{version}.json", json.dumps(entry))
