"""TLSH-style similarity digests from the quartiles of byte-triplet counts, after Oliver, Cheng and Chen (2013).

Each byte forms six triplets with pairs of the four preceding bytes, and the triplets are hashed into 128 buckets.
A digest is 70 hex digits: a checksum byte, the log of the length, the ratios of the first and second quartiles to
the third (scaled to 0-15), and two bits per bucket encoding which quartile its count falls in.
"""

import zlib
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.expressions import let
from curbline.llm.batches import make_batched_udf, to_byte_buffer

# Digests at or beyond this distance are considered unrelated.
MAX_DISTANCE = 400

BUCKET_BITS = 7
# One odd hash multiplier for each of the six triplet patterns; the top bits of the 32-bit product select the bucket.
TRIPLET_HASH_MULTIPLIERS = (
    0x9E3779B1,
    0x85EBCA77,
    0xC2B2AE3D,
    0x27D4EB2F,
    0x165667B1,
    0xCC9E2D51,
)
LENGTH_BASE = 1.25

_NUM_BUCKETS = 2**BUCKET_BITS
_LOOKBACK_BYTES = 4
_BYTES_PER_CHUNK = 2**16
_SLICE_BYTES = 2**18


def with_fingerprints(df: DataFrame, /, **texts: str) -> DataFrame:
    """Add a :func:`fingerprint` column for each ``output_name=input_column`` keyword; defaults to hashing ``text``.

    Digests are computed per row without a shuffle, so duplicate rows get equal digests and empty input gives empty
    output. Existing columns are preserved unless an output column has the same name.
    """
    return df.withColumns(
        {
            name: fingerprint(text)
            for name, text in (texts or {"fingerprint": "text"}).items()
        }
    )


def fingerprint(text: Column | str) -> Column:
    """Return the digest of a full text of any length. Equal texts have equal digests; null is treated as empty."""
    return make_batched_udf(digests, "string", _SLICE_BYTES)(text)


def fingerprint_distance(left: str, right: str) -> Column:
    """Return the distance between two digest columns, from 0 to :data:`MAX_DISTANCE`, or null if either is null.

    Each bucket adds the difference between its two quartile codes, or 6 if they are at opposite extremes. The length
    and quartile ratios add 1 for the first unit of difference and 12 for each further one. A checksum mismatch adds 1.
    """

    def parse_field(side: int, start: int | str, digits: int) -> str:
        return (
            f"CAST(conv(substring(pair[{side}], {start}, {digits}), 16, 10) AS bigint)"
        )

    def penalty(start: int, digits: int) -> str:
        return let(
            "IF(gap < 2, gap, 12 * gap - 11)",
            gap=f"abs({parse_field(0, start, digits)} - {parse_field(1, start, digits)})",
        )

    # Compare 16 buckets at a time, packed two bits each into one integer.
    word_distance = let(
        "bit_count(low) + 2 * bit_count(high & ~low) + 5 * bit_count(high & low & ~(a ^ shiftright(a, 1)))",
        a=parse_field(0, "start", 8),
        b=parse_field(1, "start", 8),
        low=f"(a ^ b) & {0x55555555}",
        high=f"shiftright(a ^ b, 1) & {0x55555555}",
    )
    body_distance = f"aggregate(sequence(7, {6 + _NUM_BUCKETS // 2}, 8), 0, (total, start) -> total + {word_distance})"
    header_distance = f"CAST({parse_field(0, 1, 2)} != {parse_field(1, 1, 2)} AS int) + {penalty(3, 2)} + {penalty(5, 1)} + {penalty(6, 1)}"
    capped_distance = f"CAST(IF(score > {MAX_DISTANCE}, {MAX_DISTANCE}, score) AS int)"
    return F.expr(
        let(
            capped_distance,
            pair=f"array({left}, {right})",
            score=f"{header_distance} + {body_distance}",
        )
    )


def fingerprint_similarity(left: str, right: str) -> Column:
    """Rescale :func:`fingerprint_distance` to a similarity, from 1 for equal digests to 0 for unrelated ones."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def digests(texts: pa.Array) -> pa.Array:
    """Compute the digest of each text in a batch."""
    counts = _count_triplet_buckets(texts)
    quartiles = np.sort(counts, axis=1)[
        :, _NUM_BUCKETS // 4 - 1 : -1 : _NUM_BUCKETS // 4
    ]
    quartile_codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    data, offsets = to_byte_buffer(texts)
    fields = [
        [zlib.crc32(data[start:stop]) & 0xFF for start, stop in pairwise(offsets)],
        np.log1p(np.diff(offsets)) // np.log(LENGTH_BASE),
        ratios @ [16, 1],
        quartile_codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1],
    ]
    return pa.array(
        [row.tobytes().hex() for row in np.column_stack(fields).astype(np.uint8)],
        pa.string(),
    )


def _count_triplet_buckets(texts: pa.Array) -> np.ndarray:
    """Count each text's triplets per bucket.

    Texts are left-padded with zero bytes. Triplets that end in the padding are counted in a separate, discarded row.
    """
    data, offsets = to_byte_buffer(
        pc.binary_replace_slice(texts.fill_null(""), 0, 0, "\0" * _LOOKBACK_BYTES)
    )
    edges = np.sort(np.concatenate([offsets, offsets[:-1] + _LOOKBACK_BYTES]))
    counts = np.zeros(2 * len(texts) * _NUM_BUCKETS, np.int64)
    for start in range(_LOOKBACK_BYTES, len(data), _BYTES_PER_CHUNK):
        stop = min(start + _BYTES_PER_CHUNK, len(data))
        row_offset = np.repeat(
            np.arange(0, len(counts), _NUM_BUCKETS, np.uint32),
            np.diff(np.clip(edges, start, stop)),
        )
        chunk = data[start - _LOOKBACK_BYTES : stop].astype(np.uint32)
        current, *lagged = (
            chunk[_LOOKBACK_BYTES - lag : len(chunk) - lag]
            for lag in range(_LOOKBACK_BYTES + 1)
        )
        current = current << 16
        for multiplier, (near, far) in zip(
            TRIPLET_HASH_MULTIPLIERS, combinations(lagged, 2)
        ):
            bucket = (current | near << 8 | far) * multiplier >> 32 - BUCKET_BITS
            counts += np.bincount(row_offset + bucket, minlength=len(counts))
    return counts.reshape(-1, _NUM_BUCKETS)[1::2]
