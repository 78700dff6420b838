"""Lossless SentencePiece encoding and decoding, using a Viterbi pass over an Aho-Corasick automaton.

At each byte the automaton returns the longest piece ending there, and its output links give the shorter
matches. Each match relaxes the best score at that position. The result is the segmentation with the highest sum
of log-probabilities, which is how unigram models encode. BPE models store merge ranks instead, so their ranks are
converted to probabilities with Zipf's law. This yields about as many pieces as BPE, though not always the same ones.

Texts are first split into chunks between any two bytes that are never adjacent within a piece. No piece spans such
a boundary, so the chunks are independent: they are deduplicated and then segmented in one vectorized pass.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from curbline.functions.spans import lengths_to_offsets
from curbline.llm.batches import (
    from_byte_buffer,
    concat_lists,
    make_batched_udf,
    to_byte_buffer,
)
from curbline.llm.piece_automaton import NO_PIECE, PieceAutomaton

_SPACE_MARK = "\u2581"
_UNKNOWN_PENALTY = 10.0
_SLICE_BYTES = 2**21
_SLICE_IDS = 2**19
# Chunks longer than this are too rare to benefit from vectorization.
_MAX_VECTORIZED_LENGTH = 256


class PieceVocabulary:
    """A vocabulary of piece bytes and scores indexed by id, plus the 256 byte-fallback ids.

    Empty pieces, such as control symbols, are never emitted and decode to an empty string. With
    ``leading_space``, a space is prepended to each text before encoding.
    """

    def __init__(
        self,
        pieces: Sequence[bytes],
        scores: Sequence[float],
        byte_ids: Sequence[int],
        leading_space: bool,
    ):
        reserved_ids = set(byte_ids)
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece and piece_id not in reserved_ids
        }
        self._pieces = pa.array(pieces, pa.large_binary())
        self._lengths = np.array([len(piece) for piece in pieces])
        self._scores = np.array(scores, np.float64)
        self._byte_ids = np.array(byte_ids, np.int32)
        self._leading_space = leading_space
        self._automaton = PieceAutomaton(piece_to_id)
        self._is_cut = np.ones(256 * 256, bool)
        self._is_cut[
            [a << 8 | b for piece in piece_to_id for a, b in zip(piece, piece[1:])]
        ] = False
        # Out-of-vocabulary characters fall back to bytes. The penalty applies once, on the leading byte.
        unknown_score = (
            min((scores[piece_id] for piece_id in piece_to_id.values()), default=0)
            - _UNKNOWN_PENALTY
        )
        self._byte_scores = np.where(np.arange(256) >> 6 == 0b10, 0, unknown_score)

    @classmethod
    def from_file(cls, path: str) -> "PieceVocabulary":
        """Load a SentencePiece model. It must be lossless: byte fallback enabled and normalisation disabled."""
        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = "A  \ufb01\t"
        normalised = model.normalize(probe).replace(_SPACE_MARK, " ")
        if (
            not all(map(model.is_byte, byte_ids))
            or normalised.removeprefix(" ") != probe
        ):
            raise ValueError(
                f"{path} normalises text or lacks byte fallback, so it cannot encode without loss"
            )
        piece_ids = range(model.get_piece_size())
        pieces = [
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in piece_ids
        ]
        for piece_id in piece_ids:
            if (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                pieces[piece_id] = b""
        for byte, piece_id in enumerate(byte_ids):
            pieces[piece_id] = bytes([byte])
        scores = [model.get_score(piece_id) for piece_id in piece_ids]
        is_bpe = all(score.is_integer() for score in scores)
        return cls(
            pieces,
            zipf_scores(len(pieces)) if is_bpe else scores,
            byte_ids,
            normalised.startswith(" "),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, " " * self._leading_space),
        )
        data, offsets = to_byte_buffer(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = from_byte_buffer(data, boundaries).dictionary_encode()
        ids = concat_lists(
            self._segment(chunks.dictionary).take(chunks.indices),
            np.searchsorted(boundaries, offsets),
        )
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        data, offsets = to_byte_buffer(self._pieces.take(ids.flatten()))
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        prefix = b" " * self._leading_space
        texts = from_byte_buffer(data, offsets[lengths_to_offsets(lengths)]).to_pylist()
        decoded = [text.removeprefix(prefix).decode(errors="replace") for text in texts]
        return pa.array(
            decoded, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _segment(self, chunks: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(chunks).to_numpy() > _MAX_VECTORIZED_LENGTH
        long_ids = pa.array(
            map(self._segment_alone, chunks.filter(is_long).to_pylist()),
            pa.list_(pa.int32()),
        )
        all_ids = pa.concat_arrays(
            [self._segment_together(chunks.filter(~is_long)), long_ids]
        )
        return all_ids.take(
            np.argsort(np.argsort(is_long, kind="stable"), kind="stable")
        )

    def _segment_alone(self, chunk: bytes) -> list[int]:
        """Return the best segmentation of a single chunk, using a scalar Viterbi pass."""
        best_scores = [0.0]
        backpointers = [NO_PIECE]
        next_shorter = self._automaton.shorter.item
        for end, (byte, piece) in enumerate(
            zip(chunk, self._automaton.scan(chunk)), start=1
        ):
            best_scores.append(best_scores[-1] + self._byte_scores.item(byte))
            backpointers.append(self._byte_ids.item(byte))
            while piece != NO_PIECE:
                if (
                    score := best_scores[end - self._lengths.item(piece)]
                    + self._scores.item(piece)
                ) > best_scores[end]:
                    best_scores[end], backpointers[end] = score, piece
                piece = next_shorter(piece)
        pieces, end = [], len(chunk)
        while end:
            pieces.append(backpointers[end])
            end -= self._lengths.item(backpointers[end])
        return pieces[::-1]

    def _segment_together(self, chunks: pa.Array) -> pa.ListArray:
        """Return the best segmentation of each chunk, using a vectorized Viterbi pass and backtracking."""
        data, offsets = to_byte_buffer(chunks)
        order = np.argsort(offsets[:-1] - offsets[1:], kind="stable")
        starts = offsets[order]
        position = np.diff(offsets)[order]
        backpointers, step_offsets = self._viterbi(data, starts, position)
        piece_ending_at = np.full(len(data), NO_PIECE, np.int32)
        active = np.arange(len(starts))
        while active.size:
            pieces = backpointers[step_offsets[position] + active]
            piece_ending_at[starts[active] + position - 1] = pieces
            position = position - self._lengths[pieces]
            active = active[position > 0]
            position = position[position > 0]
        ends = np.flatnonzero(piece_ending_at != NO_PIECE)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, offsets), piece_ending_at[ends]
        )

    def _viterbi(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the last piece on the best path to every position. Chunks must be sorted by descending length.

        The piece for chunk ``i`` after ``position`` bytes is ``backpointers[step_offsets[position] + i]``.
        """
        active_counts = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0) + 1), "right"
        )
        step_offsets = lengths_to_offsets(active_counts)
        best_scores = np.zeros(step_offsets[-1])
        backpointers = np.zeros(step_offsets[-1], np.int32)
        states = np.zeros(len(starts), np.int32)
        for position in range(1, len(active_counts)):
            n_active = active_counts[position]
            step = slice(step_offsets[position], step_offsets[position + 1])
            input_bytes = data[starts[:n_active] + (position - 1)]
            states = self._automaton.step(states[:n_active], input_bytes)
            best_scores[step] = (
                best_scores[step_offsets[position - 1] :][:n_active]
                + self._byte_scores[input_bytes]
            )
            backpointers[step] = self._byte_ids[input_bytes]
            active = np.arange(n_active)
            pieces = self._automaton.longest[states]
            while (matched := (pieces != NO_PIECE).nonzero()[0]).size:
                active, pieces = active[matched], pieces[matched]
                scores = (
                    best_scores[step_offsets[position - self._lengths[pieces]] + active]
                    + self._scores[pieces]
                )
                better = (scores > best_scores[step][active]).nonzero()[0]
                (
                    best_scores[step][active[better]],
                    backpointers[step][active[better]],
                ) = (scores[better], pieces[better])
                pieces = self._automaton.shorter[pieces]
        return backpointers, step_offsets


def zipf_scores(n_pieces: int) -> np.ndarray:
    """Return Zipf log-probabilities by piece rank, rounded so that floating-point sums are exact."""
    weights = 1 / np.arange(1, n_pieces + 1)
    return np.round(np.log(weights / weights.sum()) * 2**16) / 2**16


def encode_pieces(
    docs: DataFrame, vocabulary: PieceVocabulary, output: str = "ids"
) -> DataFrame:
    """Encode ``text`` without truncation into piece ids in column ``output``, replacing any column of that name.

    Null text gives null and empty text an empty array. Ties between segmentations go to the one with the longer
    last piece. Rows are encoded independently, so duplicates get the same ids and empty input gives empty output.
    """
    return docs.withColumn(
        output, make_batched_udf(vocabulary.encode, "array<int>", _SLICE_BYTES)("text")
    )


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, output: str = "text"
) -> DataFrame:
    """Decode ``ids`` into text in column ``output``. This is the exact inverse of :func:`encode_pieces`.

    A null array gives null, null ids are skipped, and invalid UTF-8 is replaced with U+FFFD. An id outside the
    vocabulary raises an error.
    """
    return df.withColumn(
        output, make_batched_udf(vocabulary.decode, "string", _SLICE_IDS)("ids")
    )
