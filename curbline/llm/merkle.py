"""A Merkle manifest of a corpus with an inclusion proof for every row, using only built-in Spark functions.

Each group of rows forms a subtree, and the subroots are the leaves of a top-level tree. Digests are lowercase hex
SHA-256. A parent is the digest of its two children's concatenated hex, or of its only child's hex.

Proofs are built by pointer jumping. Every node starts with a pointer to its parent and a proof holding its sibling.
Joining each node to the ancestor it points to doubles the pointer distance and concatenates the proofs, so a tree of
height h takes log2(h) joins. Nodes that have been skipped are no longer needed, so each join processes fewer nodes.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from curbline.functions.expressions import identifier, let, struct
from curbline.operators.frames import (
    row_hash_sql,
    aggregate_by,
    with_columns,
    with_columns_no_pushdown,
)
from curbline.operators.lookups import with_join_hint, left_join_lookup
from curbline.operators.numbering import number_rows
from curbline.operators.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Each shuffle groups 2 ** 8 adjacent nodes, enough to compute the eight levels above them locally.
LEVELS_PER_SHUFFLE = 8
# Salt the joins to avoid hot keys: a node is replicated once per 2 ** 10 nodes that point to it.
SHARE_BITS = 10


def leaf_digest_sql(fields: Sequence[str] = LEAF_FIELDS) -> str:
    """Build SQL for a row's leaf digest. Each field expression is encoded as BYTE_LENGTH:TEXT, or a dash if null."""
    encoded_fields = (
        f"coalesce(concat(octet_length(string({field})), ':', string({field})), '-')"
        for field in fields
    )
    return f"sha2(concat({', '.join(encoded_fields)}), 256)"


def build_manifest(
    docs: DataFrame,
    group_by: str = "lang",
    fields: Sequence[str] = LEAF_FIELDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf``, the ``subroot`` of its ``group_by`` group, the ``root`` and its ``proof``.

    Leaves are sorted by ``doc_id`` within a group, and groups are sorted bytewise by name. A single leaf is its own
    subroot, and a single subroot is the root. A proof lists, from the leaf up, each ``sibling`` (empty for an only
    child) and whether it is ``on_left``. Columns listed in ``carry`` pass through in the ``carried`` struct.

    Null forms its own group, and nulls sort first among both groups and ids. Rows with equal ids are sorted by leaf,
    and duplicate rows each get a leaf. Null and empty fields hash differently, and texts are hashed in full whatever
    their length. Other columns are ignored, and empty input gives an empty manifest.
    """
    carry_exprs = (
        [f"struct({', '.join(map(identifier, carry))}) AS carried"] if carry else []
    )
    group_key_sql = f"coalesce(concat('=', {group_by}), '') AS name"
    hashed_df = materialize(
        docs.selectExpr(
            group_key_sql, "doc_id", f"{leaf_digest_sql(fields)} AS leaf", *carry_exprs
        ),
        "leaves",
    )
    numbered_df = number_rows(
        with_columns(hashed_df, tie=row_hash_sql(hashed_df)),
        ["name", "doc_id", "leaf", "tie"],
        "position",
    )
    trees = aggregate_by(
        numbered_df, ["name"], first="min(position)", n_leaves="count(*)"
    )
    trees = number_rows(trees, ["name"], "tree", first=0)
    n_trees, max_leaves = trees.selectExpr(
        "count(*)", "coalesce(max(n_leaves), 1)"
    ).first()

    leaves = with_columns(
        left_join_lookup(numbered_df, trees, "name"), index="position - first"
    )
    leaf_proofs, subroots = _build_proofs(
        leaves.drop("name", "tie", "position", "first"), max_leaves
    )
    top_tree_leaves = subroots.selectExpr(
        "0L AS tree",
        "tree AS index",
        "leaf",
        f"{n_trees}L AS n_leaves",
        "n_leaves AS n_rows",
    )
    subroot_proofs, _ = _build_proofs(top_tree_leaves, n_trees)
    salt_sql = f"explode(sequence(0, shiftright(n_rows - 1, {SHARE_BITS}))) AS share"
    salted_subroots = materialize(
        subroot_proofs.selectExpr("index AS tree", "level", salt_sql, "proof", "reach"),
        "hops",
    )
    full_proofs = _jump_pointers(
        with_columns(leaf_proofs, subroot="reach"), salted_subroots, SHARE_BITS
    )
    hex_proof_sql = f"transform(proof, step -> {struct(sibling='lower(hex(step.sibling))', on_left='step.on_left')}) AS proof"
    return full_proofs.selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "reach AS root",
        hex_proof_sql,
        *["carried"] * len(carry_exprs),
    )


def verify_leaves(manifest: DataFrame, leaf_sql: str) -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf_sql`` and each proof, and ``verified`` if it equals ``root``.

    A null leaf fails verification.
    """
    parent_sql = "sha2(IF(step.on_left, concat(step.sibling, node), concat(node, step.sibling)), 256)"
    recomputed_df = with_columns(
        manifest,
        folded_root=f"aggregate(proof, {leaf_sql}, (node, step) -> {parent_sql})",
    )
    return with_columns(recomputed_df, verified="folded_root <=> root")


def audit_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Compare a corpus with an earlier manifest, marking each ``doc_id`` 'intact', 'altered', 'missing' or 'added'.

    An id is intact if its leaves and their counts are unchanged and all of their proofs verify against the root.
    """
    manifest_leaves = verify_leaves(manifest, "leaf").selectExpr(
        "doc_id", "leaf", "verified", "1 AS was", "0 AS now"
    )
    all_leaves = manifest_leaves.union(
        docs.selectExpr("doc_id", leaf_digest_sql(fields), "true", "0", "1")
    )
    leaf_counts = aggregate_by(
        all_leaves,
        ["doc_id", "leaf"],
        verified="min(verified)",
        was="sum(was)",
        now="sum(now)",
    )
    status_sql = """CASE WHEN sum(was) = 0 THEN 'added' WHEN sum(now) = 0 THEN 'missing'
        WHEN every(verified AND was = now) THEN 'intact' ELSE 'altered' END"""
    return aggregate_by(leaf_counts, ["doc_id"], status=status_sql)


def _build_proofs(leaves: DataFrame, max_leaves: int) -> tuple[DataFrame, DataFrame]:
    """Return the leaves, each with its ``proof`` and the root of its ``tree`` as ``reach``, and the tree roots."""
    height = max(max_leaves - 1, 1).bit_length()
    nodes, roots = _build_trees(
        leaves.select("tree", "n_leaves", "index", "leaf"), height
    )
    leaves, inner_nodes = leaves.drop("n_leaves").join(
        nodes.where("level = 0"), ["tree", "index"]
    ), nodes.where("level > 0")
    for distance in (2**power for power in range((height - 1).bit_length())):
        salt_shift = min(distance, SHARE_BITS)
        n_replicas = 2 ** (distance - salt_shift)
        salt_sql = f"explode(sequence(index * {n_replicas}, index * {n_replicas} + {n_replicas - 1})) AS share"
        skipped_nodes = inner_nodes.where(f"level % {2 * distance} > 0")
        ancestors = materialize(
            skipped_nodes.selectExpr(
                "tree", f"level - {distance} AS level", salt_sql, "proof", "reach"
            ),
            "hops",
        )
        leaves, inner_nodes = (
            _jump_pointers(df, ancestors, salt_shift)
            for df in (leaves, inner_nodes.where(f"level % {2 * distance} = 0"))
        )
    return leaves, roots


def _jump_pointers(
    nodes: DataFrame, ancestors: DataFrame, salt_shift: int
) -> DataFrame:
    """Advance each node's pointer to its ancestor's target and append the ancestor's proof.

    ``ancestors`` is keyed by the ``tree``, ``level`` and salt (``share``) of the descendants it joins to.
    """
    lookup_df = with_join_hint(
        ancestors.withColumnsRenamed({"proof": "onward", "reach": "further"})
    )
    joined_df = with_columns(nodes, share=f"shiftright(index, {salt_shift})").join(
        lookup_df, ["tree", "level", "share"], "left"
    )
    updated_df = with_columns(
        joined_df,
        proof="concat(proof, coalesce(onward, array()))",
        reach="coalesce(further, reach)",
    )
    return updated_df.drop("share", "onward", "further")


def _build_trees(level_nodes: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """Hash the trees bottom-up. Return every node's parent pointer, and every tree's root in the ``leaf`` column."""
    parent_sql = "sha2(concat(below[2 * i], coalesce(get(below, 2 * i + 1), '')), 256)"
    parent_level_sql = let(
        f"transform(sequence(0, int((size(below) - 1) DIV 2)), i -> {parent_sql})",
        below="element_at(rows, -1)",
    )
    proof_step_sql = struct(
        sibling="unhex(coalesce(get(rows[up], i ^ 1), ''))", on_left="i % 2 = 1"
    )
    node_dfs, root_dfs = [], []
    for base_level in range(0, height, LEVELS_PER_SHUFFLE):
        chunks = with_columns(
            level_nodes, run=f"shiftright(index, {LEVELS_PER_SHUFFLE})"
        )
        chunks = aggregate_by(
            chunks,
            ["tree", "n_leaves", "run"],
            lowest="sort_array(collect_list(struct(index, leaf))).leaf",
        )
        level_offsets_sql = f"filter(sequence(0, {LEVELS_PER_SHUFFLE - 1}), up -> shiftright(n_leaves - 1, {base_level} + up) > 0)"
        levels_sql = f"aggregate({level_offsets_sql}, array(lowest), (rows, up) -> array_append(rows, {parent_level_sql}))"
        chunks = materialize(
            with_columns_no_pushdown(
                chunks, rows=levels_sql, climbed=level_offsets_sql
            ).drop("lowest"),
            "nodes",
        )
        pointer_sql = struct(
            level=f"{base_level} + up",
            index=f"shiftleft(run, {LEVELS_PER_SHUFFLE} - up) + i",
            proof=f"array({proof_step_sql})",
            reach="rows[up + 1][int(i DIV 2)]",
        )
        single_leaf_sql = struct(
            level="0", index="0L", proof="array()", reach="rows[0][0]"
        )
        pointers_sql = f"flatten(transform(climbed, up -> transform(rows[up], (node, i) -> {pointer_sql})))"
        node_dfs.append(
            chunks.selectExpr(
                "tree",
                f"inline(IF(n_leaves = 1, array({single_leaf_sql}), {pointers_sql}))",
            )
        )
        chunk_roots = chunks.selectExpr(
            "tree", "n_leaves", "run AS index", "element_at(rows, -1)[0] AS leaf"
        )
        is_root = f"n_leaves <= {2 ** (base_level + LEVELS_PER_SHUFFLE)}"
        root_dfs.append(chunk_roots.where(is_root))
        level_nodes = chunk_roots.where(f"NOT {is_root}")
    return reduce(DataFrame.union, node_dfs), reduce(DataFrame.union, root_dfs)
