"""Optimal string alignment (OSA) distance, which counts an adjacent transposition as one edit.

Spark's ``levenshtein`` counts a transposition as two edits and compares characters rather than bytes, so
these Arrow UDFs compute the distance instead, vectorizing the dynamic programming (DP) across a batch of pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

# Only this many leading UTF-8 bytes of each string are compared.
MAX_COMPARED_BYTES = 255

# Pairs are grouped by string length into buckets of this width, and each bucket is processed together.
_LENGTH_BUCKET_SIZE = 8

# Maximum number of pairs whose DP tables are held in memory at once when comparing against lists.
_PAIR_BATCH_SIZE = 10_000


class _EncodedTexts:
    """A batch of strings as case-folded bytes."""

    def __init__(self, strings: pa.Array):
        self.missing = strings.is_null().to_numpy(zero_copy_only=False)
        binary = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        self.lengths = np.minimum(np.diff(offsets), MAX_COMPARED_BYTES)
        self._starts = offsets[:-1]
        self._bytes = np.frombuffer(
            bytes(data_buffer or b"").lower() + bytes(MAX_COMPARED_BYTES), np.uint8
        )

    def matrix(self, rows: np.ndarray) -> np.ndarray:
        """Return a byte matrix with one column per selected string. Values past the end of a string are arbitrary."""
        return self._bytes[
            self._starts[rows] + np.arange(self.lengths[rows].max())[:, None]
        ]


def _compute_edit_distances(left: _EncodedTexts, right: _EncodedTexts) -> np.ndarray:
    distances = np.zeros(len(left.lengths), np.int32)
    bucket_ids = (
        left.lengths // _LENGTH_BUCKET_SIZE * MAX_COMPARED_BYTES
        + right.lengths // _LENGTH_BUCKET_SIZE
    )
    for bucket_id in np.unique(bucket_ids):
        rows = np.flatnonzero(bucket_ids == bucket_id)
        distances[rows] = _compute_osa_distances(
            left.matrix(rows),
            left.lengths[rows],
            right.matrix(rows),
            right.lengths[rows],
        )
    return distances


def _compute_osa_distances(
    left: np.ndarray,
    left_lengths: np.ndarray,
    right: np.ndarray,
    right_lengths: np.ndarray,
) -> np.ndarray:
    """Compute the OSA distance between corresponding columns of two byte matrices.

    Each DP cell stores its cost minus its position in the right string. This makes insertions zero-cost,
    so a cumulative minimum computes a whole DP row for every pair at once.
    """
    distances = right_lengths.copy()
    row = prev_row = np.zeros((len(right) + 1, right.shape[1]), np.int16)
    is_match = np.zeros(right.shape, bool)
    for position, byte in enumerate(left, start=1):
        is_match, prev_is_match = right == byte, is_match
        costs = row + 1
        np.minimum(costs[1:], row[:-1] - is_match, out=costs[1:])
        np.minimum(
            costs[2:],
            prev_row[:-2] - 1,
            out=costs[2:],
            where=is_match[:-1] & prev_is_match[1:],
        )
        row, prev_row = np.minimum.accumulate(costs, axis=0), row
        finished = np.flatnonzero(left_lengths == position)
        distances[finished] += row[right_lengths[finished], finished]
    return distances


@F.arrow_udf(IntegerType())
def spelling_edits(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the minimum number of byte insertions, deletions, substitutions and transpositions, ignoring ASCII case."""
    left = _EncodedTexts(first)
    right = _EncodedTexts(second)
    return pa.array(
        _compute_edit_distances(left, right), mask=left.missing | right.missing
    )


@F.arrow_udf(DoubleType())
def spelling_distance(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the edit distance normalized to [0, 1] by the longer length; null if either is null or both are empty."""
    return _compute_normalized_distances(first, second)


@F.arrow_udf(ArrayType(DoubleType()))
def spelling_distances(texts: pa.Array, names: pa.Array) -> pa.Array:
    """Return the :func:`spelling_distance` from a string to each name in a list. Pairs are deduplicated per batch."""
    counts = names.value_lengths().fill_null(0).to_numpy()
    left, right = (
        strings.dictionary_encode(null_encoding="encode")
        for strings in (texts, names.flatten())
    )
    n_unique_names = len(right.dictionary)
    pair_codes = (
        np.repeat(left.indices.to_numpy().astype(np.int64), counts) * n_unique_names
        + right.indices.to_numpy()
    )
    unique_codes, inverse_indices = np.unique(pair_codes, return_inverse=True)
    batches = (
        unique_codes[start : start + _PAIR_BATCH_SIZE]
        for start in range(0, len(unique_codes), _PAIR_BATCH_SIZE)
    )
    batch_distances = [
        _compute_normalized_distances(
            left.dictionary.take(batch // n_unique_names),
            right.dictionary.take(batch % n_unique_names),
        )
        for batch in batches
    ]
    distances = (
        pa.chunked_array(batch_distances, pa.float64())
        .combine_chunks()
        .take(inverse_indices)
    )
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, distances, mask=names.is_null())


def _compute_normalized_distances(first: pa.Array, second: pa.Array) -> pa.Array:
    left = _EncodedTexts(first)
    right = _EncodedTexts(second)
    max_lengths = np.maximum(left.lengths, right.lengths)
    null_mask = left.missing | right.missing | (max_lengths == 0)
    return pa.array(
        _compute_edit_distances(left, right) / np.maximum(max_lengths, 1),
        mask=null_mask,
    )
