"""Test token file write/read round trips against the tokenizer's output for whole texts."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbline.llm import addressable_codes, queries
from curbline.llm.token_files import read_token_files, tokens_at, write_token_files
from curbline.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    make_skewed_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_documents,
    stream_order,
    collect_tuples,
)

_BYTE_TOKENIZER = "byte_bpe_50k.json"
_EDGE_CASE_FRAGMENTS = [
    *"aAÉ×Σİ1'.$ \n\x0b\x1c\xa0́",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def _ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


@pytest.fixture(scope="module")
def encoders():
    return [
        TextEncoder(resolve_tokenizer_path(queries.WORD_TOKENIZER), by_word)
        for by_word in (True, False)
    ]


@pytest.mark.parametrize(
    "widths", [addressable_codes.CHUNK_WIDTHS, (1, 2, 1, 4, 8, 8, 8)]
)
@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 20_000])
def test_addressable_codes_round_trip_with_sequential_and_random_access(widths, count):
    rng = np.random.default_rng(count)
    values = rng.integers(2**32, size=count, dtype=np.uint32) >> rng.integers(
        32, size=count, dtype=np.uint32
    )
    levels = addressable_codes.encode(values, widths)
    positions = rng.permutation(count)
    assert np.array_equal(addressable_codes.decode(levels), values)
    assert np.array_equal(
        addressable_codes.decode_at(levels, positions), values[positions]
    )


def test_encode_rejects_value_exceeding_total_bit_width():
    with pytest.raises(ValueError, match="more than 12 bits"):
        addressable_codes.encode(np.array([4096], np.uint32), (8, 4))


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
)
def test_per_word_encoding_matches_whole_text_encoding(encoders, texts):
    per_word_ids, whole_text_ids = (
        encoder.encode(pa.array(texts, pa.string())).to_pylist() for encoder in encoders
    )
    assert per_word_ids == whole_text_ids


def test_word_cache_eviction_does_not_change_ids(encoders, monkeypatch):
    monkeypatch.setattr("curbline.llm.tokenizing._MOST_REMEMBERED_BYTES", 500)
    for seed in range(9):
        per_word_ids, whole_text_ids = (
            encoder.encode(pa.array([generate_text(seed, 200, "bb").title()]))
            for encoder in encoders
        )
        assert per_word_ids.equals(whole_text_ids)


def test_per_word_mode_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(resolve_tokenizer_path(_BYTE_TOKENIZER), by_word=True)


def test_edge_case_rows_round_trip_in_order_and_support_random_access(spark, tmp_path):
    rows = [row[:2] for row in make_edge_case_rows()] + [
        (doc_id, generate_text(doc_id, 50)) for doc_id in range(10, 200)
    ]
    rows += make_skewed_rows(100, 600)
    path = str(tmp_path / "token files")
    tokenizer_path = resolve_tokenizer_path(_BYTE_TOKENIZER)
    write_token_files(
        documents(spark, rows, clashing=True),
        path,
        tokenizer_path,
        end_id=2,
        file_tokens=1000,
    )
    rows.sort(key=stream_order)
    ids = _ids(_BYTE_TOKENIZER, [text for _, text in rows])
    expected = zip(
        accumulate(map(len, ids), initial=0),
        (doc_id for doc_id, _ in rows),
        map(bytes, ids),
    )
    assert sorted(
        collect_tuples(read_token_files(spark, path), "start", "doc_id", "ids")
    ) == list(expected)

    stream = np.concatenate(ids).tolist()
    positions_df = spark.range(-7, len(stream) + 70, 7).toDF("position")
    assert (
        sorted(collect_tuples(tokens_at(positions_df, path)))
        == list(enumerate(stream))[::7]
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), path, tokenizer_path, end_id=2)


def test_empty_input_produces_empty_stream(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(_BYTE_TOKENIZER),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_token_stream_query_matches_tokenizer_output(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in read_sample_documents(sample_dir)
        )
    )
    ids = _ids(queries.WORD_TOKENIZER, texts)
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert sorted(collect_tuples(queries.token_stream(spark, sample_dir))) == list(
        expected
    )


def test_small_dataframe_without_size_estimate_uses_few_write_tasks(spark, tmp_path):
    docs_df = spark.createDataFrame(
        [(1, "one"), (2, "two"), (3, None)], "doc_id long, text string"
    )
    write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_path(queries.WORD_TOKENIZER), end_id=2
    )
    partition_ids = [int(file.name.split("-")[1]) for file in tmp_path.glob("tokens-*")]
    assert partition_ids and max(partition_ids) < spark.sparkContext.defaultParallelism
