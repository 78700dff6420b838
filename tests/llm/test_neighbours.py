"""Test that each document is compared with its ring neighbour, across partition boundaries and with wraparound."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from curbline.llm.fingerprints import MAX_DISTANCE, digests
from curbline.llm.neighbours import compare_with_next
from curbline.llm.queries import neighbour_likeness
from tests.llm.corpora import (
    make_skewed_rows,
    documents,
    make_edge_case_rows,
    read_sample_documents,
    stream_order,
    collect_tuples,
)
from tests.llm.test_fingerprints import reference_difference


def _digest(text):
    return digests(pa.array([text]))[0].as_py()


def _similarity(left, right):
    return 1 - reference_difference(_digest(left), _digest(right)) / MAX_DISTANCE


def _expected_ring_neighbours(rows):
    ordered = [
        (doc_id, text or "") for doc_id, text, *_ in sorted(rows, key=stream_order)
    ]
    for (doc_id, text), (_, next_text) in zip(ordered, ordered[-1:] + ordered):
        yield (
            doc_id,
            len(text),
            _digest(text),
            _similarity(text, next_text),
        ), text, next_text


@pytest.mark.parametrize(
    "rows",
    [[], [(5, "alone")], make_edge_case_rows(), make_skewed_rows(None, 400)],
    ids=len,
)
def test_edit_expression_can_reference_next_text(spark, rows):
    expected = []
    for base_row, text, next_text in _expected_ring_neighbours(rows):
        edited = text + next_text[: len(text)]
        expected.append(
            (
                *base_row,
                sha256(edited.encode()).hexdigest(),
                _digest(edited),
                _similarity(text, edited),
            )
        )
    result_df = compare_with_next(
        documents(spark, rows, clashing=True), "concat(text, left(next_text, n_chars))"
    )
    assert Counter(collect_tuples(result_df)) == Counter(expected)


def test_hot_id_rows_are_spread_across_partitions(spark, without_coalescing):
    rows = make_skewed_rows(7, 800)
    actual = collect_tuples(
        compare_with_next(documents(spark, rows)).selectExpr(
            "*", "spark_partition_id()"
        )
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        row for row, *_ in _expected_ring_neighbours(rows)
    )
    assert len({partition_id for doc_id, *_, partition_id in actual if doc_id == 7}) > 2


def test_query_matches_reference_on_sample(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_documents(sample_dir)]
    assert sorted(collect_tuples(neighbour_likeness(spark, sample_dir))) == [
        row for row, *_ in _expected_ring_neighbours(rows)
    ]
