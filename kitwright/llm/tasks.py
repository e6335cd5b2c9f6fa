"""Utilities for running Python in Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kitwright.distributed.shipping import ship_library

SLICE_SIZE = 1 << 20
SLICE_ROWS = 256


def text_bytes(text: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def map_in_batches(
    spark: SparkSession,
    values: Column,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply a function to a binary or array column in slices of about ``SLICE_SIZE`` elements, or one oversized value."""
    ship_library(spark)

    @F.arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in iter_slice_bounds(batch):
                yield function(batch[start:end])

    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and evaluate it twice.
    return apply_in_slices.asNondeterministic()(values)


def iter_slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield slice bounds covering about ``SLICE_SIZE`` bytes or array elements and at most ``SLICE_ROWS`` rows each."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    for start, end in pairwise(
        get_run_offsets(
            np.cumsum(lengths.fill_null(0).to_numpy()) // SLICE_SIZE
        ).tolist()
    ):
        yield from pairwise([*range(start, end, SLICE_ROWS), end])


def get_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the array length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def rebatch_by_keys(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by numeric keys so that no group spans multiple batches. Groups must be of bounded size."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffer, batch])
        last_group_start = get_run_offsets(*(table[key].to_numpy() for key in keys))[-2]
        buffer = table[last_group_start:].to_batches()
        if last_group_start:
            yield table[:last_group_start]
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the slices between consecutive offsets into an Arrow binary array without copying the values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def unpack_binary(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``pack_binary``, returning the flattened values as ``dtype`` and their offsets."""
    _, offsets_buffer, data_buffer = packed.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(packed) + 1, 4 * packed.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer, np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
