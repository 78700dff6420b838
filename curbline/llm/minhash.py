"""Word shingling, MinHash signatures and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

from dataclasses import dataclass
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from curbline.functions.spans import lengths_to_offsets, span_indices
from curbline.llm.batches import sorted_set, to_byte_buffer

SIGNATURE_SCHEMA = (
    "struct<n_shingles: bigint, digest: binary, bands: array<bigint>, sketch: binary>"
)

_SHINGLES_PER_BATCH = 512
_MARGIN_STDDEVS = 5.5


@dataclass(frozen=True)
class MinHash:
    """Shingling, MinHash and LSH banding parameters.

    With the defaults, the bands and the sketch have a combined false negative rate of about 6 in a million
    for pairs whose similarity is exactly 0.8, and 1 in a hundred million at 0.85.
    """

    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 6
    sketch_words: int = 16
    seed: int = 0

    @property
    def n_samples(self) -> int:
        """The number of MinHash values per set."""
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        word_hashes, n_words = _hash_words(texts)
        starts = lengths_to_offsets(n_words + self.shingle_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[span_indices(starts[:-1], n_words)] = word_hashes
        shingles = padded
        for offset in range(1, self.shingle_words):
            shingles = _splitmix64(shingles[:-1]) + padded[offset:]
        shingles = _splitmix64(shingles)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        return [
            sorted_set(shingles[start : start + count])
            for start, count in zip(starts.tolist(), counts.tolist())
        ]

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return :meth:`shingle_sets` as Arrow lists of bigints."""
        return pa.array(
            [shingles.view(np.int64) for shingles in self.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, set digest, LSH band keys and odd sketch, as :data:`SIGNATURE_SCHEMA`."""
        sets = self.shingle_sets(texts)
        minhashes = _splitmix64(
            self._samples(sets) + (np.arange(self.n_samples, dtype=np.uint64) << 32)
        )
        band_keys = minhashes.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        n_bits = 64 * self.sketch_words
        bit_indices = (minhashes % n_bits).astype(np.intp) + n_bits * np.arange(
            len(sets)
        )[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=n_bits * len(sets)).reshape(
                len(sets), n_bits
            )
            & 1
        )
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "bands": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * self.bands, band_keys
            ),
            "sketch": pa.array(
                map(bytes, np.packbits(parities.astype(bool), axis=1)), pa.binary()
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)

    def estimate(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from the Hamming distance between sketches, given as 64-bit words.

        Equal MinHash values cancel in the XOR, and each mismatch flips two bits.
        """
        n_bits = 64 * self.sketch_words
        hamming_fraction = (
            np.bitwise_count(sketch ^ other_sketches).sum(axis=-1) / n_bits
        )
        return np.maximum(
            1
            + n_bits
            / (4 * self.n_samples)
            * np.log(np.maximum(1 - 2 * hamming_fraction, 1e-9)),
            0,
        )

    def least_estimate(self, similarity: float) -> float:
        """Return a high-probability lower bound on the estimate for a pair with this true similarity."""
        return similarity - _MARGIN_STDDEVS * sqrt(
            similarity * (1 - similarity) / self.n_samples
        )

    def _samples(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's minimum hash under each permutation, a multiplication of odd 32-bit integers."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.n_samples, dtype=np.uint32
            )
            | 1
        )
        minhashes = np.full((len(sets), self.n_samples), 2**32 - 1, np.uint32)
        for minima, shingles in zip(minhashes, sets):
            values = shingles.astype(np.uint32) | 1
            for start in range(0, len(values), _SHINGLES_PER_BATCH):
                np.minimum(
                    minima,
                    (
                        values[start : start + _SHINGLES_PER_BATCH, None] * multipliers
                    ).min(axis=0),
                    out=minima,
                )
        return minhashes


def shared_shingle_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, with a bit for each shingle that also occurs in another set."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bit_indices = np.cumsum(is_shared) - 1
    n_bits = 64 * (int(is_shared.sum()) // 64 + 1)
    bitmaps = np.empty((len(sets), n_bits // 8), np.uint8)
    for bitmap, (start, stop) in zip(
        bitmaps, pairwise(lengths_to_offsets([len(shingles) for shingles in sets]))
    ):
        member_ids = shingle_ids[start:stop]
        bits = np.zeros(n_bits, bool)
        bits[bit_indices[member_ids[is_shared[member_ids]]]] = True
        bitmap[:] = np.packbits(bits)
    return bitmaps.view(np.uint64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and each text's word count, after ASCII lowercasing and splitting on ASCII whitespace."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.string()), " " * 8, ""
        )
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Hash words in 8-byte chunks, mixing in the remaining byte count to encode each chunk's position in its word.
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    n_chunks = (lengths + 7) >> 3
    chunk_offsets = lengths_to_offsets(n_chunks)
    remaining = np.repeat(lengths + 8 * chunk_offsets[:-1], n_chunks) - 8 * np.arange(
        chunk_offsets[-1]
    )
    chunks = uint64_view[np.repeat(boundaries[1::2], n_chunks) - remaining] << (
        8 * np.maximum(8 - remaining, 0)
    ).view(np.uint64)
    prefix_sums = lengths_to_offsets(
        _splitmix64(_splitmix64(chunks) + remaining.view(np.uint64)).view(np.int64)
    )
    return np.diff(prefix_sums[chunk_offsets]).view(np.uint64), np.diff(
        np.searchsorted(starts, offsets)
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
