"""Test near-duplicate detection against all-pairs Jaccard similarity of shingle sets. The edited copies are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import queries, spanning_links
from curbline.llm.minhash import MinHash
from curbline.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from curbline.llm.selection import exclude_by_keys, filter_by_keys
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_documents,
    collect_tuples,
)


def _shingles(text, n=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def _brute_force_clusters(texts, n=5):
    sets, labels = [_shingles(text, n) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            sets[a]
            and labels[a] != labels[b]
            and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def _numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé\0 \t\n\x0b\x1f\xa0", max_size=60),
        min_size=2,
        max_size=4,
    )
)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hash_sets = [
        set(hashes.tolist())
        for hashes in MinHash(shingle_words=2).shingle_sets(
            pa.array(texts, pa.string())
        )
    ]
    shingle_sets = [_shingles(text, 2) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_odd_sketches_estimate_high_similarities_accurately():
    minhash = MinHash(shingle_words=1)
    for shift, similarity, max_std in ((20, 0.8, 0.03), (2, 178 / 182, 0.012)):
        starts = [
            start + offset for start in range(0, 10**5, 200) for offset in (0, shift)
        ]
        texts = [_numbered_words(start, start + 180) for start in starts]
        sketch_bytes = b"".join(
            minhash.signatures(pa.array(texts)).field("sketch").to_pylist()
        )
        sketches = np.frombuffer(sketch_bytes, np.uint64).reshape(len(texts), -1)
        estimates = minhash.estimate(sketches[::2], sketches[1::2])
        assert abs(estimates.mean() - similarity) < 0.005 and estimates.std() < max_std
        assert estimates.min() > minhash.least_estimate(similarity)


def test_splitting_large_buckets_into_blocks_preserves_clusters(
    spark, without_broadcasts
):
    rng = random.Random(2)
    base_words = generate_text(1, 120).split()
    passage = generate_text(2, 60)
    variants = [
        " ".join(
            f"x{rng.random()}" if rng.random() < 0.025 else word for word in base_words
        )
        for _ in range(120)
    ]
    chain = [_numbered_words(start, start + 100) for start in range(0, 400, 8)]
    shared_prefix = [f"{passage} {generate_text(seed, seed)}" for seed in range(3, 60)]
    threshold_cases = [
        _numbered_words(1000, 1044),
        _numbered_words(1000, 1054),
        _numbered_words(2000, 2043),
        _numbered_words(2000, 2054),
    ]
    texts = variants + chain + shared_prefix + threshold_cases + [passage.upper()] * 100
    rng.shuffle(texts)
    groups_df = find_duplicate_groups(
        documents(spark, list(enumerate(texts))), block_documents=16
    )
    assert sorted(collect_tuples(groups_df)) == _brute_force_clusters(texts)


def test_texts_sharing_only_boilerplate_are_not_compared_across_blocks(
    spark, monkeypatch
):
    # The last pair is exactly at the similarity threshold: all 80 shingles of the shorter text are among the longer's 100.
    texts = [
        f"{_numbered_words(0, 84)} {_numbered_words(100 * n, 100 * n + 25)}"
        for n in range(1, 150)
    ]
    texts += [_numbered_words(0, 84), _numbered_words(-20, 84)]
    compared_ids = set()
    original_block_pairs = spanning_links._block_pairs

    def spy_block_pairs(bucket_df, block_weight):
        compared_ids.update(
            doc_id for (doc_id,) in collect_tuples(bucket_df, "key.doc_id")
        )
        return original_block_pairs(bucket_df, block_weight)

    monkeypatch.setattr(spanning_links, "_block_pairs", spy_block_pairs)
    groups_df = find_duplicate_groups(
        documents(spark, list(enumerate(texts))), block_documents=4
    )
    assert sorted(collect_tuples(groups_df)) == _brute_force_clusters(
        texts
    ) and compared_ids == {149, 150}


def test_finds_near_duplicates_in_boilerplate_bucket_with_singleton_anchor(spark):
    # Texts with fewer unique words share more LSH bands, so the anchor is one of the singletons.
    singletons = [
        f"{_numbered_words(0, 200)} {_numbered_words(1000 * n, 1000 * n + 28)}"
        for n in range(1, 300)
    ]
    originals = [
        f"{_numbered_words(0, 200)} {_numbered_words(-1000 * n, -1000 * n + 35)}"
        for n in range(1, 9)
    ]
    texts = singletons + originals + [f"{text} more" for text in originals]
    groups_df = find_duplicate_groups(
        documents(spark, list(enumerate(texts))), block_documents=32
    )
    assert sorted(collect_tuples(groups_df)) == _brute_force_clusters(texts)


def test_handles_edge_case_rows(spark):
    actual = collect_tuples(
        find_duplicate_groups(documents(spark, make_edge_case_rows(), clashing=True)),
        "doc_id",
        "component_id",
        "kept",
    )
    representatives = [
        (doc_id, doc_id, True)
        for doc_id in (1, 2, 3, 4, 5, 6, 7, 7, 7, None, None, -(2**63))
    ]
    assert Counter(actual) == Counter(
        [*representatives, (None, 7, False), (2**63 - 1, -(2**63), False)]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = make_edge_case_rows()
    docs_df = documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:4] for row in collect_tuples(deduplicated_df)) == Counter(
        set(rows) - {rows[9], rows[-1]}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_groups(documents(spark, [])).isEmpty()


def test_key_filters_are_exact_with_and_without_bitmap(spark, monkeypatch):
    df = spark.range(-1, 2000).selectExpr("nullif(id, -1) AS word")
    keys_df = spark.range(0, 3000, 3)
    for max_bitmap_words in (2**21, 1):
        monkeypatch.setattr(
            "curbline.llm.selection._MOST_BITMAP_WORDS", max_bitmap_words
        )
        assert Counter(collect_tuples(filter_by_keys(df, "word", keys_df))) == Counter(
            (n,) for n in range(0, 2000, 3)
        )
        unmatched_rows = [(None,), *((n,) for n in range(2000) if n % 3)]
        assert Counter(collect_tuples(exclude_by_keys(df, "word", keys_df))) == Counter(
            unmatched_rows
        )


def test_query_clusters_sample_by_four_word_shingles(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_sample_documents(sample_dir), key=lambda row: row["doc_id"]
        )
    ]
    assert sorted(
        collect_tuples(queries.near_duplicate_groups(spark, sample_dir))
    ) == _brute_force_clusters(texts, 4)
