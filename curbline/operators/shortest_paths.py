"""Multi-source shortest paths over a graph partitioned into blocks.

The graph is partitioned into blocks of nearby links, and each task computes shortest paths within a block.
Blocks then synchronize the distances of their shared boundary nodes, and those that receive a shorter distance
run again. The number of iterations depends on how many block boundaries a path crosses, not on its number of links.
If paths keep crossing boundaries, neighbouring blocks are merged as long as they still fit in one task.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps

from curbline.functions.spans import lengths_to_offsets, span_indices
from curbline.operators.frames import window_clause, aggregate_by, with_columns
from curbline.operators.lookups import with_join_hint
from curbline.operators.scratch import materialize, create_scratch_folder

LINKS_PER_BLOCK = 125_000

# Blocks start merging after this many iterations, up to this multiple of the target block size.
_PASSES_BEFORE_GROWTH = 3
_MAX_GROWTH_FACTOR = 8

_DISTANCES_SCHEMA = "block int, node long, distance double"


def distances_from_sources(
    links: DataFrame, sources: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return the ``distance`` from each ``node`` to its nearest source node, or null if none is reachable.

    ``links`` holds undirected edges between nodes ``a`` and ``b`` with a non-negative ``length``. Links with
    similar ``locality`` are assigned to the same block. ``sources`` must have a ``node`` column.
    """
    spark = links.sparkSession
    links = materialize(links.select("a", "b", "length", "locality"), "links")
    n_links = links.count()
    n_blocks = max(
        ceil(n_links / links_per_block), spark.sparkContext.defaultParallelism
    )
    partitioned = links.repartitionByRange(n_blocks, "locality", "a", "b")
    partitioned = partitioned.selectExpr(
        "a", "b", "length", "spark_partition_id() AS block"
    )
    path = create_scratch_folder(spark, "blocks")
    # Partition the files by block so that each iteration reads only the links of the active blocks.
    partitioned.write.mode("append").partitionBy("block").parquet(path)
    links = spark.read.schema(partitioned.schema).parquet(path)

    ports = materialize(
        _find_boundary_nodes(
            links.selectExpr("block", "explode(array(a, b)) AS node"), sources
        ),
        "ports",
    )
    iteration = 0
    while not (
        stale_blocks := materialize(
            ports.where("stale").select("block").distinct(), "stale"
        )
    ).isEmpty():
        active_blocks = with_join_hint(stale_blocks.where("block >= 0"))
        cogrouped = _cogroup_by_block(
            *(df.join(active_blocks, "block", "left_semi") for df in (links, ports))
        )
        ports, iteration = (
            _sync_boundary_distances(
                ports, cogrouped.applyInArrow(_relax_boundary_nodes, _DISTANCES_SCHEMA)
            ),
            iteration + 1,
        )
        if (
            iteration >= _PASSES_BEFORE_GROWTH
            and n_blocks > 1
            and 2 * n_links / n_blocks <= _MAX_GROWTH_FACTOR * links_per_block
        ):
            n_blocks /= 2
            links, ports = (
                with_columns(df, block="shiftright(block, 1)") for df in (links, ports)
            )
        ports = materialize(ports, "ports")
    return aggregate_by(
        _cogroup_by_block(links, ports).applyInArrow(
            _compute_block_distances, _DISTANCES_SCHEMA
        ),
        ["node"],
        distance="min(distance)",
    )


def _cogroup_by_block(links: DataFrame, ports: DataFrame) -> PandasCogroupedOps:
    return links.groupBy("block").cogroup(ports.groupBy("block"))


def _find_boundary_nodes(block_nodes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each block's boundary nodes (ports): its source nodes and the nodes it shares with other blocks.

    A boundary node is ``stale`` until its block has been searched from the node's current distance.
    """
    with_sources = block_nodes.unionByName(
        sources.selectExpr("node", "0D AS distance"), allowMissingColumns=True
    )
    nodes = aggregate_by(
        with_sources, ["node"], blocks="collect_set(block)", distance="min(distance)"
    )
    return nodes.where("size(blocks) > 1 OR distance = 0").selectExpr(
        "explode(blocks) AS block", "node", "distance", "distance IS NOT NULL AS stale"
    )


def _sync_boundary_distances(ports: DataFrame, updates: DataFrame) -> DataFrame:
    """Update each boundary node to the minimum distance found for it across all blocks."""
    joined = ports.join(
        updates.withColumnRenamed("distance", "found"), ["block", "node"], "left"
    )
    with_minimums = with_columns(
        joined,
        own="least(distance, found)",
        best=f"min(least(distance, found)) {window_clause(['node'])}",
    )
    return with_minimums.selectExpr(
        "block", "node", "best AS distance", "NOT (best <=> own) AS stale"
    )


def _relax_boundary_nodes(links: pa.Table, ports: pa.Table) -> pa.Table:
    """Return one block's boundary nodes whose distance improved. Interior nodes are emitted only after convergence."""
    distances = _compute_block_distances(links, ports)
    indices = np.searchsorted(distances["node"], ports["node"])
    new_distances, old_distances = (
        table["distance"].fill_null(np.inf).to_numpy() for table in (distances, ports)
    )
    return distances.take(np.unique(indices[new_distances[indices] < old_distances]))


def _compute_block_distances(links: pa.Table, ports: pa.Table) -> pa.Table:
    """Return the distance of each node in one block, sorted by node. Each step relaxes all links leaving the frontier."""
    nodes, endpoints = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    sort_order = np.argsort(endpoints)
    targets = np.roll(endpoints, len(links))[sort_order]
    lengths = np.tile(links["length"], 2)[sort_order]
    degrees = np.bincount(endpoints)
    offsets = lengths_to_offsets(degrees)
    distances = np.full(len(nodes), np.inf)
    seeds = ports.drop_null()
    np.minimum.at(
        distances, np.searchsorted(nodes, seeds["node"]), seeds["distance"].to_numpy()
    )
    frontier = np.flatnonzero(distances < np.inf)
    while frontier.size:
        outgoing = span_indices(offsets[frontier], degrees[frontier])
        neighbours = targets[outgoing]
        tentative_distances = (
            np.repeat(distances[frontier], degrees[frontier]) + lengths[outgoing]
        )
        frontier = np.unique(neighbours[tentative_distances < distances[neighbours]])
        np.minimum.at(distances, neighbours, tentative_distances)
    distance_column = pa.array(distances, mask=np.isinf(distances))
    return pa.table(
        {
            "block": pa.repeat(links["block"][0], len(nodes)),
            "node": nodes,
            "distance": distance_column,
        }
    )
