"""Minimum distance between geometries at any range, using branch and bound over two bounding-box trees.

Each geometry's segments are sorted along a Z-order curve and packed into a bounding-box tree with a fanout of 16, so
the tree's resolution follows the geometry's density. Both trees are traversed together, one level per iteration. The
distance between any vertex of one node and any vertex of the other is an upper bound on the distance between their
geometries, and node pairs whose boxes are further apart than the best such bound are pruned.
"""

from functools import partial

from pyspark.sql import DataFrame

from curbline.functions import planar
from curbline.functions.expressions import double, struct
from curbline.operators.concurrency import run_concurrently
from curbline.operators.frames import (
    window_clause,
    row_hash_sql,
    aggregate_by,
    with_columns,
)
from curbline.operators.lookups import look_up
from curbline.operators.numbering import number_rows
from curbline.operators.scratch import materialize
from curbline.operators.sizing import repartition_by_keys

FAN_BITS = 4

# Each left-tree node at this level tracks its own bound, so a very large geometry is spread across many tasks.
STRETCH_LEVEL = 3

# Tolerance that prevents pruning from discarding ties.
_TOLERANCE = double(1000 * planar.EPSILON)

# Morton encoding masks: each step splits every bit group in half, until adjacent bits are separated by a zero.
_MORTON_MASKS = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}
_CELLS_PER_DEGREE = 2**20

_SEARCH_KEY = ["left_tree", "right_tree", "stretch"]


def find_closest_segments(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Return the closest segment pairs for each geometry pair, including all ties and possibly some extra pairs.

    ``left`` and ``right`` are materialized segments from ``a`` to ``b``, with a geometry ID ``tree`` and a ``label``.
    ``pairs`` has ``left_tree``, ``right_tree`` and ``bound``, the maximum search distance, which may be infinite.
    The result has both tree IDs, ``left_label``, ``right_label`` and ``distance``.
    """
    spark = pairs.sparkSession
    segment_counts = (
        aggregate_by(side, ["tree"], n="count(*)").select("n") for side in (left, right)
    )
    (max_segments,) = (
        DataFrame.union(*segment_counts).selectExpr("coalesce(max(n), 1)").first()
    )
    height = -(-max_segments.bit_length() // FAN_BITS)
    left_levels, right_levels = run_concurrently(
        spark, *(partial(_build_tree_levels, side, height) for side in (left, right))
    )

    within_bound = (
        f"{planar.box_distance('left_box', 'right_box')} <= bound + {_TOLERANCE}"
    )
    frontier = with_columns(pairs, left_node="0L", right_node="0L", stretch="0L")
    for level in reversed(range(height)):
        frontier = _expand_frontier(frontier, left_levels[level], "left")
        if level < height - 1:
            frontier = frontier.where(within_bound)
        if level >= min(STRETCH_LEVEL, height - 1):
            frontier = with_columns(
                frontier, stretch="left_node" if level >= STRETCH_LEVEL else "0L"
            )
            frontier = repartition_by_keys(frontier, *_SEARCH_KEY)
        frontier = _expand_frontier(frontier, right_levels[level], "right").where(
            within_bound
        )
        exact_distance = planar.segment_distance(
            "left_a", "left_b", "right_a", "right_b"
        )
        frontier = with_columns(
            frontier,
            distance=planar.distance("left_a", "right_a") if level else exact_distance,
        )
        frontier = with_columns(
            frontier, bound=f"least(bound, min(distance) {window_clause(_SEARCH_KEY)})"
        )
        frontier = frontier.where(
            within_bound if level else f"distance <= bound + {_TOLERANCE}"
        )
    return frontier.select(
        "left_tree", "right_tree", "left_label", "right_label", "distance"
    )


def _expand_frontier(frontier: DataFrame, nodes: DataFrame, side: str) -> DataFrame:
    """Replace each frontier node on the given side with its children."""
    children = nodes.toDF(*(f"{side}_{name}" for name in nodes.columns))
    parents = frontier.drop(f"{side}_box", f"{side}_a", "distance").withColumnRenamed(
        f"{side}_node", f"{side}_parent"
    )
    return look_up(parents, children, [f"{side}_parent", f"{side}_tree"]).drop(
        f"{side}_parent"
    )


def _build_tree_levels(segments: DataFrame, height: int) -> list[DataFrame]:
    """Return the nodes of all trees by level, leaves first, each with its ``parent``, ``box`` and a vertex ``a`` in it.

    Levels are materialized separately so that the small upper levels, which every search visits, can be broadcast.
    """
    with_sort_keys = with_columns(_with_z_order(segments), tie=row_hash_sql(segments))
    numbered = number_rows(
        with_sort_keys, ["tree", "curve", "tie"], "position", first=0
    )
    segment_boxes = with_columns(numbered, box=planar.segment_box("a", "b"))

    def build_level(level: int) -> DataFrame:
        df = with_columns(
            segment_boxes, node=f"shiftright(position, {level * FAN_BITS})"
        )
        if level == 0:
            return df.select("tree", "node", "box", "a", "b", "label")
        vertex = struct(x="min_by(a.x, position)", y="min_by(a.y, position)")
        return materialize(
            aggregate_by(
                df, ["tree", "node"], box=planar.enclosing_box("box"), a=vertex
            ),
            "boxes",
        )

    levels = run_concurrently(
        segments.sparkSession, *(partial(build_level, level) for level in range(height))
    )
    parent_exprs = [f"shiftright(node, {FAN_BITS})"] * (height - 1) + ["0L"]
    return [
        with_columns(nodes, parent=parent_expr)
        for nodes, parent_expr in zip(levels, parent_exprs)
    ]


def _with_z_order(segments: DataFrame) -> DataFrame:
    """Add ``curve``, the Z-order index of each segment's midpoint, computed by interleaving the bits of x and y."""
    cell_exprs = {
        f"{axis}_bits": f"floor(((a.{axis} + b.{axis}) / 2 + 512) * {_CELLS_PER_DEGREE})"
        for axis in "xy"
    }
    df = with_columns(segments, **cell_exprs)
    for shift, mask in _MORTON_MASKS.items():
        df = with_columns(
            df,
            **{
                name: f"({name} | shiftleft({name}, {shift})) & {mask}"
                for name in cell_exprs
            },
        )
    return with_columns(df, curve="shiftleft(x_bits, 1) | y_bits").drop(*cell_exprs)
