"""Utilities for running NumPy code over a text column in chunks of bounded byte size.

Within a task, texts are concatenated into one flat array. Their *bounds* are Arrow-style offsets:
the start of each text, followed by the end of the last.
"""

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 4096

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already sets a limit.

    Spark's default batches are much larger, and both the JVM and Python hold several copies.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def text_of(column: str) -> Column:
    """Cast ``column`` to string, replacing null with empty text and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column, field_names: list[str]) -> DataFrame:
    """Add the given fields of ``struct`` to ``df`` as top-level columns."""
    return df.withColumns({name: struct[name] for name in field_names})


def text_udf(
    make_processor: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create a chunked Arrow UDF whose first argument is a non-null text column.

    ``make_processor`` runs once per task. Its result is called with one chunk of each argument.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = make_processor()
        for batch in batches:
            columns = batch.flatten()
            for chunk in iter_chunks(flat_bytes(columns[0])[1], chunk_bytes):
                yield process_chunk(*(column[chunk] for column in columns))
        # Spark reuses Python workers, so release this task's memory before the next job.
        del process_chunk
        gc.collect()
        pa.default_memory_pool().release_unused()

    set_default_arrow_batch_size(SparkSession.active())
    return lambda *columns: arrow_udf(process_batches, return_type)(F.struct(*columns))


def iter_chunks(bounds: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_size`` elements; an oversized row gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        max_stop = (
            int(np.searchsorted(bounds, bounds[start] + max_size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and its bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binaries(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``flat`` at ``bounds`` into an Arrow binary array of each segment's raw bytes."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * flat.itemsize)
    buffers = [None, offsets, pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lists(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Split ``flat`` at ``bounds`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each position in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.uint32), np.diff(bounds))


def segment_sums(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each segment; empty segments sum to 0."""
    totals = np.zeros(len(bounds) - 1)
    is_nonempty = np.diff(bounds) > 0
    totals[is_nonempty] = np.add.reduceat(
        flat, bounds[:-1][is_nonempty], dtype=np.float64
    )
    return totals


def find_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of consecutive true values within each segment of ``mask``.

    Returns the run starts, the exclusive run ends, and the bounds that group the runs by segment.
    """
    is_run_start = mask.copy()
    is_run_start[1:] &= ~mask[:-1]
    segment_starts = bounds[bounds < len(mask)]
    is_run_start[segment_starts] = mask[segment_starts]
    is_run_end = mask.copy()
    is_run_end[:-1] &= ~mask[1:] | is_run_start[1:]
    starts = np.flatnonzero(is_run_start)
    return starts, np.flatnonzero(is_run_end) + 1, np.searchsorted(starts, bounds)
