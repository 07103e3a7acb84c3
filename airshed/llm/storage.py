"""Read and write binary files directly from Spark tasks, on a shared disk, HDFS or an object store.

Each task attempt writes uniquely named files and reports them as rows. Spark keeps the output of only one
attempt, so a manifest built from those rows never references a partially written file from a lost executor.
"""

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from airshed.sources.files import Folder


def create_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its full URI. Raise ``FileExistsError`` if it exists and is not empty."""
    folder = Folder(spark, path)
    if folder.entries():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.uri()


def resolve_uri(spark: SparkSession, path: str) -> str:
    return Folder(spark, path).uri()


def repartition_by_file(files: DataFrame, file_col: str) -> DataFrame:
    """Repartition a file listing into one task per file, regardless of the listing's byte size."""
    return files.repartitionByRange(max(files.count(), 1), file_col)


def task_attempt_file_name(file_index: int) -> str:
    """Return a unique file name for the current task attempt. Names sort by partition id, then by ``file_index``."""
    return f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri):
        return fs.LocalFileSystem(use_mmap=True), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a seekable file for reading. Files on a mounted disk are memory-mapped, so ``read_buffer`` is zero-copy."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)
