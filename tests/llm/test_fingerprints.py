"""Test fingerprint digests and distances against pure-Python reference implementations."""

import math
import zlib
from itertools import combinations, product

from curbline.llm.fingerprints import (
    LENGTH_BASE,
    MAX_DISTANCE,
    TRIPLET_HASH_MULTIPLIERS,
    fingerprint_distance,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
)


def _reference_digest(text):
    data, counts = (text or "").encode(), [0] * 128
    padded = bytes(4) + data
    for end in range(4, len(padded)):
        for multiplier, (lag1, lag2) in zip(
            TRIPLET_HASH_MULTIPLIERS, combinations(range(1, 5), 2)
        ):
            counts[
                (padded[end] << 16 | padded[end - lag1] << 8 | padded[end - lag2])
                * multiplier
                % 2**32
                >> 25
            ] += 1
    quartiles = sorted(counts)[31:96:32]
    body = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    ratios = "".join(
        f"{15 * quartile // max(quartiles[2], 1):x}" for quartile in quartiles[:2]
    )
    return f"{zlib.crc32(data) % 256:02x}{int(math.log(len(data) + 1, LENGTH_BASE)):02x}{ratios}{int(body, 4):064x}"


def reference_difference(left, right):
    header_diffs = [
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in ((2, 4), (4, 5), (5, 6))
    ]
    bucket_diffs = [
        abs((int(left, 16) >> shift) % 4 - (int(right, 16) >> shift) % 4)
        for shift in range(0, 256, 2)
    ]
    score = sum(1 + 12 * (diff - 1) for diff in header_diffs if diff) + sum(
        6 if diff == 3 else diff for diff in bucket_diffs
    )
    return min(score + (left[:2] != right[:2]), MAX_DISTANCE)


def test_digests_match_reference_for_edge_case_rows(spark):
    actual = collect_tuples(
        with_fingerprints(
            documents(spark, make_edge_case_rows(), clashing=True), key="text"
        ),
        "text",
        "key",
    )
    assert len(actual) == len(make_edge_case_rows()) and all(
        digest == _reference_digest(text) for text, digest in actual
    )
    assert with_fingerprints(documents(spark, [])).select("fingerprint").isEmpty()


def test_distance_is_bounded_and_propagates_nulls(spark):
    digests = [
        _reference_digest(generate_text(seed % 3, 5 * seed * seed))
        for seed in range(12)
    ]
    pairs_df = spark.createDataFrame(
        [*product(digests, digests), (None, digests[0])], "a string, b string"
    )
    for left, right, distance in collect_tuples(
        pairs_df, "a", "b", fingerprint_distance("a", "b")
    ):
        assert distance == (left and reference_difference(left, right))


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text(1, 600)
    replacement = generate_text(2, 600, "bb")
    edits_df = documents(
        spark,
        [(n, replacement[:n] + text[n:], text) for n in (0, 20, 400, 1500, len(text))],
    )
    fingerprints_df = with_fingerprints(edits_df, edited="text", original="lang")
    scores = [
        score
        for _, score in sorted(
            collect_tuples(
                fingerprints_df, "doc_id", fingerprint_similarity("edited", "original")
            )
        )
    ]
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[1] > 0.95
        and scores[-1] < 0.6
    )
