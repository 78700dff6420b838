"""Serialization of sorted 64-bit keys and their values into packets, shuffled as one Spark row per key range.

Packets are split and concatenated using offsets only, so even very small packets add no overhead beyond their row.
"""

import numpy as np
import pyarrow as pa
import zstandard

from curbline.llm.batches import from_byte_buffer, to_byte_buffer

_UNSHUFFLE_BATCH_SIZE = 2**14


def split_key_ranges(keys: np.ndarray, n_ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted keys into ``n_ranges`` equal-width ranges and return the non-empty range ids and their offsets."""
    range_ids = ((keys >> 32) + 2**31) * n_ranges >> 32
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1) > 0)
    return range_ids[starts], np.append(starts, len(keys))


def to_packets(matrix: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the matrix rows between each pair of consecutive offsets as one binary packet."""
    return from_byte_buffer(
        np.ascontiguousarray(matrix), offsets * matrix.shape[1] * matrix.itemsize
    ).cast(pa.binary())


def from_packets(
    packets: pa.ChunkedArray, dtype: type, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packets into a matrix and its row offsets. Inverse of :func:`to_packets`."""
    data, offsets = to_byte_buffer(packets.combine_chunks())
    return data.view(dtype).reshape(-1, width), offsets // (
        width * np.dtype(dtype).itemsize
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct key's first occurrence, in key order, and the inverse indices.

    Sorting the keys with their indices packed into the low bits is twice as fast as ``np.unique``.
    """
    index_mask = 2 ** len(keys).bit_length() - 1
    order = keys & ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys.take(order)
    is_first = np.ones(len(keys), bool)
    inverse = np.empty(len(keys), np.intp)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse[order] = np.cumsum(is_first) - 1
    return order.compress(is_first), inverse


def compress(keys: np.ndarray, values: np.ndarray) -> dict[str, list[bytes]]:
    """Compress delta-encoded sorted keys and their value vectors into the columns of a single row."""
    return {
        "grams": [_compress_byte_planes(np.diff(keys, prepend=0))],
        "tallies": [_compress_byte_planes(values.T.astype(np.float32))],
    }


def decompress_rows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decompress rows produced by :func:`compress` and concatenate their keys and values in row order."""
    keys = [
        np.cumsum(_decompress_numbers(compressed.as_py(), np.int64))
        for compressed in rows["grams"]
    ]
    values = (
        _decompress_numbers(compressed.as_py(), np.float32)
        for compressed in rows["tallies"]
    )
    return np.concatenate(keys), np.concatenate(
        [
            row_values.reshape(-1, len(row_keys)).T
            for row_values, row_keys in zip(values, keys)
        ]
    )


def lookup_values(row: pa.Table, query_keys: np.ndarray) -> np.ndarray:
    """Look up keys in a row from :func:`compress`, with zeros for missing keys. Only requested values are decoded."""
    keys = np.cumsum(_decompress_numbers(row["grams"][0].as_py(), np.int64))
    positions = np.searchsorted(keys[:-1], query_keys)
    hits = np.flatnonzero(keys.take(positions) == query_keys)
    planes = _decompress_byte_planes(row["tallies"][0].as_py(), np.float32)
    hit_planes = planes.reshape(len(planes), -1, len(keys)).take(
        positions.take(hits), axis=2
    )
    values = np.zeros((len(query_keys), hit_planes.shape[1]), np.float32)
    for column, column_planes in zip(values.T, hit_planes.swapaxes(0, 1)):
        column[hits] = _unshuffle_bytes(column_planes, np.float32)
    return values


def _compress_byte_planes(values: np.ndarray) -> bytes:
    """Byte-shuffle the values (all first bytes, then all second bytes, and so on) and compress them with zstd."""
    return zstandard.compress(
        np.ascontiguousarray(
            values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
        ),
        1,
    )


def _decompress_numbers(compressed: bytes, dtype: type) -> np.ndarray:
    return _unshuffle_bytes(_decompress_byte_planes(compressed, dtype), dtype)


def _decompress_byte_planes(compressed: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )


def _unshuffle_bytes(planes: np.ndarray, dtype: type) -> np.ndarray:
    """Reassemble values from their byte planes, in batches that fit in the CPU cache."""
    value_bytes = np.empty(planes.shape[::-1], np.uint8)
    for start in range(0, len(value_bytes), _UNSHUFFLE_BATCH_SIZE):
        batch = slice(start, start + _UNSHUFFLE_BATCH_SIZE)
        for byte_index, plane in enumerate(planes):
            value_bytes[batch, byte_index] = plane[batch]
    return value_bytes.view(dtype).ravel()
