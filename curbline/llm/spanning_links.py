"""Find spanning edges between similar members of arbitrarily large groups without enumerating all pairs.

Each task runs a breadth-first search over a size-bounded tile of members, comparing a member only with unvisited
ones, and emits at most one edge per member. A large group is hash-partitioned into blocks, and its most central
member, the anchor, is replicated to every block. Members connected to the anchor are marked settled and never
compared with each other again, so a large cluster of near-duplicates takes one pass. The caller then prunes members
that provably have no edges. The remaining unsettled members are compared with every block, so no connection is lost.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbline.llm.batches import runs
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.lookups import left_join_lookup
from curbline.operators.scratch import materialize
from curbline.operators.sizing import repartition_by_keys

# Takes a tile's payloads and returns a function that tests one member against an array of candidate members.
ComparatorFactory = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEY = ["group_id", "low", "high"]
_TILES_PER_BATCH = 256


def find_spanning_links(
    members: DataFrame,
    comparer: ComparatorFactory,
    drop_isolated: Callable[[DataFrame], DataFrame],
    block_weight: int,
) -> DataFrame:
    """Return edges ``a``-``b`` that give the same connected components as all matching pairs within each group.

    ``members`` is a materialized table of ``group_id``, ``node``, ``size``, ``weight``, ``centrality`` and ``payload``.
    The weights in a block sum to roughly ``block_weight``, and a tile holds at most two blocks.
    ``drop_isolated`` filters the members of large groups; its input also includes each group's ``least_size``.
    """
    group_stats = aggregate_by(
        members,
        ["group_id"],
        blocks=f"ceil(sum(weight) / {block_weight})",
        anchor="max_by(node, centrality)",
        least_size="min(size)",
    )
    large_groups = materialize(group_stats.where("blocks > 1"), "large-groups")
    members = left_join_lookup(members, large_groups, "group_id")
    block_expr = "array(pmod(xxhash64(node), coalesce(blocks, 1)))"
    blocks = with_columns(
        members,
        low=f"explode(IF(node = anchor, sequence(0L, blocks - 1), {block_expr}))",
    )
    links = materialize(
        _find_links(
            with_columns(blocks, high="low", settled="node <=> anchor"), comparer
        ),
        "links",
    )
    if large_groups.isEmpty():
        return links.select("a", "b")

    reached = links.selectExpr(
        "group_id", "a AS node", "b AS anchor", "true AS reached"
    )
    candidates = drop_isolated(members.where("blocks > 1")).join(
        reached, ["group_id", "node", "anchor"], "left"
    )
    candidates = materialize(
        with_columns(candidates, settled="node = anchor OR reached IS NOT NULL"),
        "crowds",
    )
    return links.union(
        _find_links(_block_pairs(candidates, block_weight), comparer)
    ).select("a", "b")


def _block_pairs(crowd: DataFrame, block_weight: int) -> DataFrame:
    """Hash unsettled and settled members into separate blocks, and pair each unsettled block with every block."""
    block_counts = aggregate_by(
        crowd,
        ["group_id"],
        n_open=f"ceil(sum(IF(settled, 0, weight)) / {block_weight})",
        n_settled=f"ceil(sum(IF(settled, weight, 0)) / {block_weight})",
    )
    pending = left_join_lookup(
        crowd, materialize(block_counts, "block-counts"), "group_id"
    ).where("n_open > 0")
    assigned = with_columns(
        pending,
        own="IF(settled, n_open + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_open))",
    )
    paired = with_columns(
        assigned, other="explode(sequence(0L, n_open + IF(settled, 0, n_settled) - 1))"
    )
    # Every tile also compares members within each block, so a self-pair is needed only for single-block groups.
    paired = paired.where("own != other OR n_open + n_settled = 1")
    return with_columns(paired, low="least(own, other)", high="greatest(own, other)")


def _find_links(tiles: DataFrame, comparer: ComparatorFactory) -> DataFrame:
    sorted_tiles = repartition_by_keys(
        tiles.select(*_TILE_KEY, "node", "settled", "payload"), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY)
    return sorted_tiles.mapInArrow(
        partial(_search_tiles, comparer), "group_id bigint, a bigint, b bigint"
    )


def _search_tiles(
    comparer: ComparatorFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tile_links = (
        _find_tile_links(pa.concat_batches(list(run)), comparer)
        for _, run in runs(batches, _TILE_KEY)
    )
    for links in batched(tile_links, _TILES_PER_BATCH):
        yield pa.record_batch(
            list(np.concatenate(links, axis=1)), ["group_id", "a", "b"]
        )


def _find_tile_links(tile: pa.RecordBatch, comparer: ComparatorFactory) -> np.ndarray:
    """Search one tile and return a 3 x N array of group id, reached node and the root node of its search."""
    is_linked = comparer(tile["payload"])
    settled = tile["settled"].to_numpy(zero_copy_only=False)
    frontier = np.flatnonzero(settled).tolist()
    unvisited = np.flatnonzero(~settled)
    roots = np.full(len(tile), -1)
    while unvisited.size:
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        root = frontier[0]
        while frontier and unvisited.size:
            is_match = is_linked(frontier.pop(), unvisited)
            roots[unvisited[is_match]] = root
            frontier += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
    nodes = tile["node"].to_numpy()
    reached = roots >= 0
    return np.stack(
        [tile["group_id"].to_numpy()[reached], nodes[reached], nodes[roots[reached]]]
    )
