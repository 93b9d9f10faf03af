"""Helpers for processing Arrow batches in Python with bounded memory."""

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_SIZE = 1 << 22

Built = TypeVar("Built")


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: pa.DataType,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` to a string or array column, ``slice_size`` bytes or elements at a time.

    Rows are never split, so a slice may exceed ``slice_size`` by up to one row.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_bounded_slices(get_row_sizes(batch), slice_size):
                yield func(batch[row_slice])

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in each
    # expression that uses its result.
    return arrow_udf(
        process_batches, from_arrow_type(return_type)
    ).asNondeterministic()(column)


def get_row_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the length of each array. Nulls have size 0."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive row slices, each exceeding ``limit`` in size by at most one row."""
    row_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    slice_starts = np.flatnonzero(np.diff(row_offsets // limit, prepend=-1)).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(sizes)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as a contiguous byte array and offsets. Nulls are treated as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter for an object built once per Python worker and cached across tasks.

    The arguments are broadcast, so they must be plain data of a fixed size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
