"""Helpers for processing Arrow batches in bounded-size slices within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from curbline.functions.spans import iter_batch_slices


def make_batched_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, batch_size: int
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on slices of about ``batch_size`` bytes or items, never splitting a row."""

    def over_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for row_slice in iter_batch_slices(value_sizes(array), batch_size):
                yield func(array[row_slice])

    # Mark the UDF as nondeterministic, or Spark would re-evaluate it for each filter on its result.
    return arrow_udf(over_slices, return_type).asNondeterministic()


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the item count of each list, plus a fixed per-row overhead."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 64


def runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by the integer columns ``keys``, yielding each group's key and batches."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield tuple(key_values[start].tolist()), batch.slice(
                    start, stop - start
                )

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets: the zero-copy inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sorted_set(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than the hash-based ``np.unique``."""
    values, is_first = np.sort(values), np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
