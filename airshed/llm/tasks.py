"""Run vectorised text functions inside Spark tasks, in slices of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from airshed.llm.columns import sanitise_text
from airshed.session import new_work_folder
from airshed.sources.files import Folder

# Intermediate arrays use a few dozen bytes per character, so each slice needs tens of megabytes of memory.
SLICE_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


@cache
def _ship_package(context: SparkContext) -> None:
    """Distribute this package to the executors via the shared folder, so they do not need it installed."""
    spark = SparkSession.active()
    package = __package__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, source in _iter_source_files(resources.files(package), package):
            archive.writestr(path, source)
    folder = Folder(spark, new_work_folder(spark, "code"))
    archive_name = f"{package}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    context.addPyFile(f"{folder.uri()}/{archive_name}")


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices totalling at most ``max_size`` each. An oversized row gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slices_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts(
    text: Column | str, function: Callable[[pa.Array], pa.Array], result: pa.DataType
) -> Column:
    """Apply ``function`` as an Arrow UDF. It receives whole, non-null texts in slices of about ``SLICE_BYTES``."""
    _ship_package(SparkSession.active().sparkContext)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        chunks = [
            function(texts[row_slice]).cast(result) for row_slice in text_slices(texts)
        ]
        return pa.chunked_array(chunks, result).combine_chunks()

    return F.arrow_udf(apply_in_slices, from_arrow_type(result))(sanitise_text(text))


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], result: pa.Schema
) -> DataFrame:
    """Apply ``function`` to the Arrow batches of each partition."""
    _ship_package(rows.sparkSession.sparkContext)
    return rows.mapInArrow(function, from_arrow_schema(result))


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], pa.Table],
    result: pa.Schema,
) -> DataFrame:
    """Apply ``function`` to each group. Each group is loaded into memory, so the caller must bound its size."""
    _ship_package(rows.sparkSession.sparkContext)

    def apply(group: pa.Table) -> pa.Table:
        return function(group)

    return rows.groupBy(*keys).applyInArrow(apply, from_arrow_schema(result))
