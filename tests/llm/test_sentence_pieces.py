"""Test SentencePiece encoding against a reference Viterbi segmentation and with encode/decode round trips."""

from collections import Counter
from functools import cache
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from curbline.llm import queries
from curbline.llm.piece_automaton import NO_PIECE, PieceAutomaton
from curbline.llm.sentence_pieces import (
    PieceVocabulary,
    decode_pieces,
    encode_pieces,
    zipf_scores,
)
from curbline.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_sample_documents,
    collect_tuples,
)

_vocabulary = cache(queries.piece_vocabulary)


@cache
def _load_model_and_piece_ids():
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    normal_ids = [
        n
        for n in range(len(model))
        if not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n))
    ]
    return model, {
        model.id_to_piece(piece_id).replace("▁", " "): piece_id
        for piece_id in normal_ids
    }


def _best_segmentation_ids(text):
    (model, piece_to_id), text = _load_model_and_piece_ids(), " " * bool(text) + text
    best = [(0.0, [])]
    scores = zipf_scores(len(model))
    for end in range(1, len(text) + 1):
        candidates = (
            (start, piece_to_id.get(text[start:end]))
            for start in range(max(end - 16, 0), end)
        )
        paths = [
            (best[start][0] + scores[n], best[start][1] + [n])
            for start, n in candidates
            if n is not None
        ]
        byte_fallback_ids = [
            model.piece_to_id(f"<0x{byte:02X}>") for byte in text[end - 1].encode()
        ]
        best.append(
            max(
                [
                    *paths,
                    (best[-1][0] + scores[-1] - 10, best[-1][1] + byte_fallback_ids),
                ],
                key=lambda path: path[0],
            )
        )
    return best[-1][1]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abqé", min_size=1, max_size=4).map(str.encode), unique=True),
    st.text("abqé").map(str.encode),
)
def test_automaton_matches_all_pieces_ending_at_each_byte(pieces, text):
    automaton = PieceAutomaton(
        {piece: piece_id for piece_id, piece in enumerate(pieces)}
    )
    state = np.zeros(1, np.int32)
    for end, byte in enumerate(text, 1):
        state = automaton.step(state, np.array([byte], np.uint8))
        matches, piece_id = [], automaton.longest[state[0]]
        while piece_id != NO_PIECE:
            matches, piece_id = [*matches, pieces[piece_id]], automaton.shorter[
                piece_id
            ]
        assert matches == sorted(
            filter(text[:end].endswith, pieces), key=len, reverse=True
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=30) | st.text("the ring.\n▁<s>é梦"), min_size=1, max_size=5
    )
)
def test_segmentation_is_optimal_and_round_trips(texts):
    ids = _vocabulary().encode(pa.array(texts))
    assert ids.to_pylist() == [_best_segmentation_ids(text) for text in texts]
    assert (
        _vocabulary().decode(ids).to_pylist()
        == texts
        == [
            _load_model_and_piece_ids()[0].decode(row_ids)
            for row_ids in ids.to_pylist()
        ]
    )


def test_segmentation_is_optimal_for_long_unbroken_spans():
    texts = [
        "a " + "theresting" * 40 + " é梦",
        "short",
        "-" * 300 + "a" * 301,
        " " * 257,
    ]
    assert _vocabulary().encode(pa.array(texts)).to_pylist() == [
        _best_segmentation_ids(text) for text in texts
    ]


def test_token_counts_are_close_to_sentencepiece_bpe(sample_dir):
    english_texts = [
        " ".join(topics[name].split()) for name in ("execmodel", "objects", "types")
    ]
    for texts in (
        english_texts,
        [row["text"] for row in read_sample_documents(sample_dir)],
    ):
        n_ids = len(_vocabulary().encode(pa.array(texts)).flatten())
        assert (
            0.97
            <= n_ids / sum(map(len, _load_model_and_piece_ids()[0].encode(texts)))
            <= 1.03
        )
    words = ["technology", *english_texts[0].split()]
    matches = [
        a == b
        for a, b in zip(
            _vocabulary().encode(pa.array(words)).to_pylist(),
            _load_model_and_piece_ids()[0].encode(words),
        )
    ]
    assert matches[0] and np.mean(matches) > 0.95


def test_tie_break_prefers_longer_last_piece():
    pieces = [*map(int.to_bytes, range(256)), b"a", b"aa"]
    vocabulary = PieceVocabulary(
        pieces, [0] * 256 + [-1, -2], range(256), leading_space=False
    )
    assert vocabulary.encode(pa.array(["aaab"])).to_pylist() == [[256, 257, ord("b")]]


def test_decode_handles_control_ids_nulls_and_invalid_utf8():
    lead_byte_id = _load_model_and_piece_ids()[0].piece_to_id("<0xC3>")
    assert _vocabulary().decode(
        pa.array([[1, None, lead_byte_id, 2], None, []])
    ).to_pylist() == ["�", None, ""]


def test_edge_case_rows_round_trip(spark):
    rows = [row[:2] for row in make_edge_case_rows()] + [(8, "a" * 300_000)]
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, rows, True), _vocabulary()).drop("text"),
        _vocabulary(),
    )
    assert Counter(collect_tuples(decoded_df, "doc_id", "text")) == Counter(rows)
    assert encode_pieces(documents(spark, []), _vocabulary()).isEmpty()


def test_round_trip_query_ids_decode_with_sentencepiece(spark, sample_dir):
    rows = queries.piece_round_trip(spark, sample_dir).collect()
    assert all(row.round_trip and row.n_pieces == len(row.ids) for row in rows)
    decoded = {
        row.doc_id: _load_model_and_piece_ids()[0].decode(row.ids) for row in rows
    }
    assert decoded == {
        row["doc_id"]: row["text"] for row in read_sample_documents(sample_dir)
    }
