"""Connected components by iterative partition-local contraction.

Each task merges the edges in its partition into local components. A node that appears in several
partitions connects their components, and those connections form the next, smaller graph. The number
of iterations depends on how quickly the graph shrinks, not on its diameter.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbline.operators.frames import aggregate_by
from curbline.operators.scratch import materialize

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the bigint edges ``a``-``b`` with its ``component``, the smallest node ID in it."""
    root_mappings = []
    edges = materialize(
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b"), "links"
    )
    while True:
        n_partitions = max(ceil(edges.count() / links_per_task), 1)
        local_roots = materialize(
            _partition_links(edges, n_partitions, len(root_mappings)).mapInArrow(
                _contract_partition, "node long, root long"
            ),
            "roots",
        )
        if n_partitions == 1:
            break
        # A node has at most one root per partition.
        roots = aggregate_by(
            local_roots, ["node"], root="min(root)", all_roots="collect_set(root)"
        )
        root_mappings.append(roots.select("node", "root"))
        root_edges = (
            roots.selectExpr("root AS a", "explode(all_roots) AS b")
            .where("a != b")
            .distinct()
        )
        edges = materialize(root_edges, "links")

    labels = local_roots.toDF("node", "component")
    for depth, roots in reversed(list(enumerate(root_mappings))):
        labels = roots.join(labels.toDF("root", "component"), "root", "left")
        labels = labels.selectExpr("node", "coalesce(component, root) AS component")
        if depth:
            labels = materialize(labels, "labels")
    return labels


def _partition_links(edges: DataFrame, n_partitions: int, iteration: int) -> DataFrame:
    """Range-partition the edges evenly, colocating each node's edges where possible.

    The first iteration exploits the fact that neighbours usually have similar IDs. Later iterations
    order the nodes by a freshly salted hash, so that no ID assignment can stall convergence.
    """
    if n_partitions == 1:
        return edges.coalesce(1)
    key_a, key_b = (
        f"xxhash64({endpoint}, {iteration})" if iteration else endpoint
        for endpoint in "ab"
    )
    keyed = edges.selectExpr(
        "a",
        "b",
        f"least({key_a}, {key_b}) AS first",
        f"greatest({key_a}, {key_b}) AS second",
    )
    return keyed.repartitionByRange(n_partitions, "first", "second").select("a", "b")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the smallest node ID reachable within that partition."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    edges = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
