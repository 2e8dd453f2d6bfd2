"""Helpers for running NumPy code over size-bounded Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.sources.files import Folder
from tallylake.workspace import new_folder_path

BATCH_BYTES = 2 * 2**20
TRANSFER_BYTES = 4 * BATCH_BYTES
TRANSFER_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
LIBRARY_ARCHIVE = "tallylake-modules.zip"

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield the output columns in ``schema`` order.

    Unless already configured on the session, the Arrow batch size is lowered to ``TRANSFER_BYTES``, because both
    the executor and its Python worker retain the buffers of the largest batch they have processed.
    """
    spark = df.sparkSession
    _ship_library(spark)
    if spark.conf.get(TRANSFER_BYTES_SETTING, None) is None:
        spark.conf.set(TRANSFER_BYTES_SETTING, TRANSFER_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to batches limited to ``BATCH_BYTES`` of the ``sized_by`` column, plus at most one row."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in split_ranges_by_size(
                get_bytes_and_offsets(batch[sized_by])[1], BATCH_BYTES
            ):
                yield func(batch.slice(start, end - start))

    return map_partitions(df, process_slices, schema)


def split_ranges_by_size(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return index ranges that group items whose start offsets fall in the same ``target_size`` interval."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array without nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the slices of ``data`` between ``offsets`` in an Arrow binary array without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive item sizes to start offsets, followed by the last item's end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_items(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given item counts per group, return each item's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(counts)[group_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _ship_library(spark: SparkSession) -> None:
    """Ship the library's modules to the executors, once per application, so that they need not be installed there."""
    sc = spark.sparkContext
    if any(name.endswith(LIBRARY_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = Folder(spark, new_folder_path(spark, "library"))
    folder.publish_bytes(LIBRARY_ARCHIVE, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.absolute()}/{LIBRARY_ARCHIVE}")
