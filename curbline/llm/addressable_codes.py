"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Level 0 stores the low-order bits of every value, and each subsequent level stores the next bits of the values
that need more. Each level has a continuation bitmap marking those values. A value's rank in that bitmap, looked
up in a rank directory, is its index in the next level, so random access costs three reads per level.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from curbline.functions.spans import lengths_to_offsets

# Chunk width in bits at each level. Unused levels are not stored.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)

_WORDS_PER_RANK_BLOCK = 8


class Level(NamedTuple):
    """Packed chunks, a continuation bitmap in 64-bit words, and a rank directory with one entry per 512 bits."""

    width: int
    length: int
    chunks: np.ndarray
    continues: np.ndarray
    ranks: np.ndarray

    def chunk_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the chunks at the given positions."""
        bit_offsets = positions * self.width
        return (
            self.chunks[bit_offsets >> 3] >> (bit_offsets & 7) & 2**self.width - 1
        ).astype(np.uint32)

    def continues_at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the value at each position continues in the next level."""
        return (
            self.continues[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        blocks, bit_offsets = np.divmod(positions, 64 * _WORDS_PER_RANK_BLOCK)
        shifts = 64 - np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_RANK_BLOCK), 0, 64
        )
        preceding_bits = self.continues.reshape(-1, _WORDS_PER_RANK_BLOCK)[
            blocks
        ] << shifts.astype(np.uint64)
        return self.ranks[blocks] + np.bitwise_count(preceding_bits).sum(
            axis=1, dtype=np.int64
        )


def encode(values: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> list[Level]:
    """Split unsigned 32-bit values into levels whose chunks are 1, 2, 4 or 8 bits wide."""
    if not set(widths) <= {1, 2, 4, 8}:
        raise ValueError("chunks must be 1, 2, 4 or 8 bits wide")
    levels = []
    for width in widths:
        high_bits = values >> width
        has_next = high_bits > 0
        bitmap = np.packbits(has_next, bitorder="little")
        words = np.pad(bitmap, (0, -len(bitmap) % (8 * _WORDS_PER_RANK_BLOCK))).view(
            "<u8"
        )
        ranks = lengths_to_offsets(np.bitwise_count(words))[
            ::_WORDS_PER_RANK_BLOCK
        ].astype(np.uint32)
        levels.append(
            Level(
                width,
                len(values),
                _pack_chunks(values.astype(np.uint8) & 2**width - 1, width),
                words,
                ranks,
            )
        )
        if not (values := high_bits.compress(has_next)).size:
            return levels
    raise ValueError(f"a value needs more than {sum(widths)} bits")


def decode_at(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode only the values at the given positions."""
    values = np.zeros(len(positions), np.uint32)
    pending = np.arange(len(positions))
    shift = 0
    for level in levels:
        values[pending] |= level.chunk_at(positions) << shift
        has_next = level.continues_at(positions)
        pending = pending[has_next]
        positions = level.rank(positions[has_next])
        shift = shift + level.width
    return values


def decode(levels: Sequence[Level]) -> np.ndarray:
    """Decode all values in order."""
    high_bits = np.zeros(0, np.uint32)
    for level in reversed(levels):
        lanes = [
            level.chunks >> shift & 2**level.width - 1
            for shift in range(0, 8, level.width)
        ]
        values = np.column_stack(lanes).ravel()[: level.length].astype(np.uint32)
        has_next = np.unpackbits(
            level.continues.view(np.uint8), bitorder="little"
        ).view(bool)
        values[np.flatnonzero(has_next)] |= high_bits << level.width
        high_bits = values
    return high_bits


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    chunks = np.pad(chunks, (0, -len(chunks) % chunks_per_byte))
    return sum(
        chunks[lane::chunks_per_byte] << lane * width for lane in range(chunks_per_byte)
    )
