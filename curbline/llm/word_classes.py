"""Encode texts as n-gram model symbols. Every token, however rare, is represented by its own 64-bit hash.

A token is a run of ASCII letters, digits and non-ASCII characters, or any other single character except a space,
tab or carriage return, so punctuation and interior newlines are tokens. A token that repeats the previous one
gets a different symbol, so that repeated tokens are not scored as a sequence of likely words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from curbline.llm.batches import to_byte_buffer

N_SYMBOLS = 2**64
# Tokens never contain spaces, so these sentinels do not correspond to any real token.
START, END = (xxhash.xxh3_64_intdigest(name) >> 1 for name in (b" start", b" end"))

_REPEAT_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# The odd multipliers of the SplitMix64 generator.
_LENGTH_FACTOR, *_MIXING_FACTORS = (
    0x9E3779B97F4A7C15,
    0xBF58476D1CE4E5B9,
    0x94D049BB133111EB,
)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
# Tokens longer than this are too rare to benefit from vectorized hashing.
_MAX_VECTORIZED_LENGTH = 32

_BLANK, _IN_WORD, _OTHER = range(3)
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if byte in b" \t\r"
        else _IN_WORD if byte.isalnum() or byte > b"\x7f" else _OTHER
    )
    for byte in map(int.to_bytes, range(256))
)


def encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols of all texts as one flat array, along with the offsets that delimit each text."""
    data, offsets = to_byte_buffer(pc.ascii_trim_whitespace(texts))
    data = b"".join([data, b" " * 8])
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    in_word = byte_classes == _IN_WORD
    in_token = byte_classes != _BLANK
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    ends = np.flatnonzero(is_boundary[1:] & in_token)
    symbols = _hash_tokens(data, starts, ends - starts + 1).view(np.int64)
    offsets = np.searchsorted(starts, offsets)
    is_repeat = np.zeros(len(symbols) + 1, bool)
    is_repeat[1:-1], is_repeat[offsets] = symbols[1:] == symbols[:-1], False
    symbols[np.flatnonzero(is_repeat)] *= _REPEAT_HASH_MULTIPLIER
    return symbols, offsets


def marked(
    symbols: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with start and end markers, and return the padded symbols and the indices of those to predict."""
    padding = [END] + [START] * order
    padded = np.insert(
        symbols, np.repeat(offsets, len(padding)), np.tile(padding, len(offsets))
    )[1:]
    return padded, np.flatnonzero(padded != START)


def extended(grams: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one symbol. The hash XORs all symbols, each rotated by its distance from the last."""
    bits = grams.view(np.uint64)
    return (bits << 1 | bits >> 63).view(np.int64) ^ symbols


def _hash_tokens(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a vectorized hash of all tokens, eight bytes at a time."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = _mix_bits(
        lengths.view(np.uint64) * _LENGTH_FACTOR
        ^ blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_LENGTH, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = _mix_bits(
            hashes[pending]
            ^ blocks[starts[pending] + offset]
            & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    for factor in _MIXING_FACTORS:
        bits *= factor
        bits ^= bits >> 31
    return bits
