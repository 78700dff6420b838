"""Test Merkle manifests against a reference implementation that hashes each tree level by level."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import batched

import pytest

from curbline.llm import merkle, queries
from curbline.llm.merkle import audit_documents, build_manifest, verify_leaves
from curbline.operators.frames import with_columns
from curbline.operators.scratch import materialize
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_sample_documents,
    collect_tuples,
)

_FIELDS = ("doc_id", "text", "lang", "source")


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(values):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def _compute_root_and_proofs(nodes):
    """Return the Merkle root and each leaf's proof as a list of (sibling hash, sibling is on the left) pairs."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index >> level
            proof.append(
                (
                    "".join(nodes[node_index ^ 1 : (node_index ^ 1) + 1]),
                    node_index % 2 == 1,
                )
            )
        nodes, level = [digest(*children) for children in batched(nodes, 2)], level + 1
    return nodes[0], proofs


def build_expected_manifest(entries):
    """Yield (id, leaf, subroot, root, proof) for each (group, id, leaf) entry."""
    groups = defaultdict(list)
    for group, *member in sorted(
        entries, key=lambda entry: [(value is not None, value) for value in entry]
    ):
        groups[group].append(member)
    subtrees = [
        _compute_root_and_proofs([leaf for _, leaf in members])
        for members in groups.values()
    ]
    root, subroot_proofs = _compute_root_and_proofs(
        [subroot for subroot, _ in subtrees]
    )
    for members, (subroot, proofs), subroot_proof in zip(
        groups.values(), subtrees, subroot_proofs
    ):
        yield from (
            (*member, subroot, root, (*proof, *subroot_proof))
            for member, proof in zip(members, proofs)
        )


def _manifest_row_counts(manifest_df):
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in manifest_df.collect()
    )


def test_builds_trees_of_different_heights_across_multiple_shuffles(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(merkle, "LEVELS_PER_SHUFFLE", 3)
    monkeypatch.setattr(merkle, "SHARE_BITS", 1)
    group_sizes = {
        "": 1,
        "B": 2,
        "a": 3,
        "b": 8,
        "c": 9,
        "é": 64,
        "\uffff": 65,
        "\U0001f600": 300,
    }
    rows = [
        (1000 - n, f"text {n}", lang, "web")
        for lang, size in group_sizes.items()
        for n in range(size)
    ] + make_edge_case_rows()
    manifest_df = build_manifest(
        documents(spark, rows, clashing=True), fields=_FIELDS, carry=["a.b"]
    )
    manifest_df = materialize(manifest_df, "manifest")
    assert _manifest_row_counts(manifest_df) == Counter(
        build_expected_manifest(
            (row[2], row[0], compute_leaf_hash(row)) for row in rows
        )
    )
    assert set(
        collect_tuples(verify_leaves(manifest_df, "leaf"), "verified", "carried")
    ) == {(True, ("own a.b",))}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]], ids=len)
def test_single_leaf_is_root_and_empty_input_has_no_root(spark, rows):
    actual = collect_tuples(build_manifest(documents(spark, rows), fields=_FIELDS))
    assert actual == [(row[0], *[compute_leaf_hash(row)] * 3, []) for row in rows]


def test_audit_detects_altered_missing_and_added_documents(spark, sample_dir):
    rows = read_sample_documents(sample_dir)
    manifest_df = materialize(queries.corpus_manifest(spark, sample_dir), "manifest")
    leaves = (
        (
            row["lang"],
            row["doc_id"],
            compute_leaf_hash(map(row.get, merkle.LEAF_FIELDS)),
        )
        for row in rows
    )
    assert _manifest_row_counts(manifest_df) == Counter(build_expected_manifest(leaves))

    modified_rows = [
        rows[0] | {"text": rows[0]["text"] + " "},
        rows[1],
        *rows[1:-1],
        rows[2] | {"doc_id": -5},
    ]
    tampered_manifest_df = with_columns(
        manifest_df, proof=f"IF(doc_id = {rows[3]['doc_id']}, reverse(proof), proof)"
    )
    audit_df = audit_documents(
        spark.createDataFrame(modified_rows), tampered_manifest_df
    ).where("status != 'intact'")
    altered = {rows[i]["doc_id"]: "altered" for i in (0, 1, 3)}
    assert dict(collect_tuples(audit_df)) == altered | {
        rows[-1]["doc_id"]: "missing",
        -5: "added",
    }
