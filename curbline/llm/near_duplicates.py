"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further work.
2. Nodes that share an LSH band are candidates. Their odd sketches are compared without reading the text,
   and those that may meet the threshold are connected into candidate clusters.
3. The texts of each cluster are fetched once, and its links are verified against the full shingle sets.

In an oversized bucket or cluster, such as pages sharing the same boilerplate, shingle frequencies are counted first.
A text with too many unique shingles cannot match any other member, so it is pruned from cross-block comparisons.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm.batches import make_batched_udf, to_byte_buffer
from curbline.llm.minhash import SIGNATURE_SCHEMA, MinHash, shared_shingle_bitmaps
from curbline.llm.selection import (
    ROW_KEY,
    exclude_by_keys,
    filter_by_keys,
    prefilter_by_keys,
)
from curbline.llm.spanning_links import find_spanning_links
from curbline.operators.components import connected_components
from curbline.operators.frames import window_clause, aggregate_by, with_columns
from curbline.operators.lookups import left_join_lookup
from curbline.operators.scratch import materialize, materialize_step, scratch_step

DOCUMENTS_PER_BLOCK = 1024

_SLICE_BYTES = 2**18
# A document's weight in a block is its shingle count divided by this value, with a minimum of 1.
_SHINGLES_PER_WEIGHT_UNIT = 256


def find_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 80,
    minhash: MinHash = MinHash(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two texts are linked if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent. The
    component id is the lowest doc_id in the connected component, and that document is the one kept. Null or blank
    texts have no shingles and no links; long texts are not truncated. Duplicate rows get identical results.
    A null doc_id is used as the component id only if all members have a null doc_id. Other columns are ignored,
    and empty input gives empty output. ``block_documents`` controls the work per task and never affects the result.
    """
    return _assign_representatives(
        docs, min_percent, minhash, block_documents
    ).selectExpr(
        "key.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "key.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = 80,
    minhash: MinHash = MinHash(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Keep one full row per component of :func:`find_duplicate_groups`, even if that row has exact duplicates."""
    assignments = _assign_representatives(docs, min_percent, minhash, block_documents)
    key_stats = aggregate_by(
        assignments, ["key"], kept="every(key = keeper)", copies="count(*)"
    )
    duplicates = materialize(key_stats.where("NOT kept OR copies > 1"), "duplicates")
    unique_docs = exclude_by_keys(docs, ROW_KEY, duplicates.select("key"))
    if (repeated_keys := duplicates.where("kept").select("key")).isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, ROW_KEY, repeated_keys).dropDuplicates(["doc_id", "text"])
    )


def _assign_representatives(
    docs: DataFrame, min_percent: int, minhash: MinHash, block_documents: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, and the key of its component's representative as ``keeper``."""
    spark = docs.sparkSession
    signature_udf = make_batched_udf(minhash.signatures, SIGNATURE_SCHEMA, _SLICE_BYTES)
    signatures = docs.select(
        F.expr(ROW_KEY).alias("key"), signature_udf("text").alias("signature")
    )
    rows = materialize(signatures.select("key", "signature.*"), "signatures")
    nodes = materialize_step(spark, partial(_deduplicate_shingle_sets, rows), "sets")
    candidates = materialize_step(
        spark, partial(_lsh_bucket_members, nodes), "candidates"
    )

    def prune_using_payload(members: DataFrame) -> DataFrame:
        return _prune_unmatchable(
            members, members.selectExpr("node", "payload AS text"), minhash, min_percent
        )

    def fetch_texts_and_prune(members: DataFrame) -> DataFrame:
        texts = _with_texts(members.select("node", "key").distinct(), docs)
        return _prune_unmatchable(members, texts, minhash, min_percent)

    with scratch_step(spark, "families") as store:
        sketch_comparator_factory = partial(
            _make_sketch_comparator, minhash, min_percent
        )
        clusters = connected_components(
            find_spanning_links(
                candidates,
                sketch_comparator_factory,
                fetch_texts_and_prune,
                block_documents,
            )
        )
        cluster_members = store(
            _with_texts(_family_members(candidates, clusters), docs).withColumnRenamed(
                "text", "payload"
            )
        )
    links = find_spanning_links(
        cluster_members,
        partial(_make_jaccard_comparator, minhash, min_percent),
        prune_using_payload,
        block_documents,
    )
    representatives = materialize(
        _select_representatives(nodes, connected_components(links)), "keepers"
    )
    assignments = left_join_lookup(
        rows.select("key", "n_shingles", "digest"), representatives, "digest"
    )
    return with_columns(assignments, keeper="coalesce(keeper, key)")


def _deduplicate_shingle_sets(rows: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, with its lowest row key. Ids are stable only once materialized."""
    first_aggs = {
        column: f"first({column})" for column in ("n_shingles", "bands", "sketch")
    }
    shingle_sets = aggregate_by(
        rows.where("n_shingles > 0"),
        ["digest"],
        key="min(key)",
        copies="count(*)",
        **first_aggs,
    )
    return with_columns(shingle_sets, node="monotonically_increasing_id()")


def _lsh_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each LSH bucket with multiple nodes. Buckets with identical members form one group."""
    postings = nodes.selectExpr("node", "explode(bands) AS bucket")
    buckets = aggregate_by(
        postings, ["bucket"], size="count(*)", group_id="bit_xor(xxhash64(node))"
    )
    shared_buckets = materialize(buckets.where("size > 1"), "buckets")
    members = left_join_lookup(
        prefilter_by_keys(postings, "bucket", shared_buckets.select("bucket")),
        shared_buckets,
        "bucket",
    ).where("size > 1")
    members = aggregate_by(
        members.repartition("node"), ["node", "group_id"], mates="sum(size)"
    )
    members = members.selectExpr(
        "group_id",
        "node",
        "1 AS weight",
        f"sum(mates) {window_clause(['node'])} AS centrality",
    )
    return members.join(
        nodes.selectExpr("node", "key", "n_shingles AS size", "sketch AS payload"),
        "node",
    )


def _family_members(candidates: DataFrame, clusters: DataFrame) -> DataFrame:
    nodes = candidates.select("node", "key", "size", "centrality").distinct()
    members = clusters.withColumnRenamed("component", "group_id").join(nodes, "node")
    return with_columns(
        members, weight=f"greatest(size / {_SHINGLES_PER_WEIGHT_UNIT}, 1)"
    )


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each node to its ``text`` by row key. Prefiltering keeps most other texts out of the shuffle."""
    nodes = materialize(nodes, "wanted")
    texts = prefilter_by_keys(
        docs.selectExpr(f"{ROW_KEY} AS key", "text"), "key", nodes.select("key")
    )
    return nodes.join(texts.dropDuplicates(["key"]), "key")


def _prune_unmatchable(
    members: DataFrame, texts: DataFrame, minhash: MinHash, min_percent: int
) -> DataFrame:
    """Drop members with too few shared shingles to reach the threshold even against their smallest possible match."""
    shingle_udf = make_batched_udf(minhash.shingle_lists, "array<bigint>", _SLICE_BYTES)
    shingles = texts.withColumn("shingles", shingle_udf("text")).selectExpr(
        "node", "explode(shingles) AS shingle"
    )
    unique_shingles = aggregate_by(
        shingles, ["shingle"], node="min(node)", users="count(*)"
    ).where("users = 1")
    member_counts = members.join(
        aggregate_by(unique_shingles, ["node"], unshared="count(*)"), "node", "left"
    )
    min_combined_size = f"100 * size + greatest(100 * least_size, {min_percent} * size)"
    max_intersection = "100 * (size - coalesce(unshared, 0))"
    return member_counts.where(
        f"{100 + min_percent} * {max_intersection} >= {min_percent} * ({min_combined_size})"
    )


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the representative key (``keeper``) for each ``digest`` that has exact or near duplicates."""
    labelled = nodes.select("node", "digest", "key", "copies").join(
        components, "node", "left"
    )
    labelled = labelled.where("copies > 1 OR component IS NOT NULL")
    labelled = materialize(
        labelled.selectExpr("digest", "key", "coalesce(component, node) AS component"),
        "components",
    )
    representatives = materialize(
        aggregate_by(labelled, ["component"], keeper="min(key)"), "firsts"
    )
    return left_join_lookup(labelled, representatives, "component").select(
        "digest", "keeper"
    )


def _make_sketch_comparator(
    minhash: MinHash, min_percent: int, sketches: pa.Array
) -> Callable:
    sketch_words = (
        to_byte_buffer(sketches)[0].view(np.uint64).reshape(len(sketches), -1)
    )
    min_estimate = minhash.least_estimate(min_percent / 100)
    return (
        lambda index, other_indices: minhash.estimate(
            sketch_words[index], sketch_words[other_indices]
        )
        >= min_estimate
    )


def _make_jaccard_comparator(
    minhash: MinHash, min_percent: int, texts: pa.Array
) -> Callable:
    shingle_sets = minhash.shingle_sets(texts)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitmaps = shared_shingle_bitmaps(shingle_sets)

    def is_similar(index: int, other_indices: np.ndarray) -> np.ndarray:
        intersection = np.bitwise_count(bitmaps[index] & bitmaps[other_indices]).sum(
            axis=1, dtype=np.int64
        )
        return 100 * intersection >= min_percent * (
            sizes[index] + sizes[other_indices] - intersection
        )

    return is_similar
