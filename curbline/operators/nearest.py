"""Nearest-neighbour join from points to segments, with no distance limit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbline.functions import planar
from curbline.functions.expressions import double
from curbline.functions.planar import EPSILON
from curbline.operators.frames import (
    first_per_key,
    min_with_ties,
    window_clause,
    aggregate_by,
    with_columns,
)
from curbline.operators.grid import box_join
from curbline.operators.lookups import look_up
from curbline.operators.scratch import materialize, create_scratch_folder

# The pyramid's leaf cells are about 0.001 degrees wide. Each higher level merges 16 by 16 cells, and
# the top level is a single 1024-degree cell that covers every coordinate.
_LEAF_WIDTH = 2.0**-10
_BITS_PER_LEVEL = 4
_TOP_LEVEL = 5
_ORIGIN = -512

# Tolerance that prevents pruning from discarding ties.
_TOLERANCE = double(1000 * EPSILON)


def join_nearest_segments(
    points: DataFrame,
    segments: DataFrame,
    tie_order: Sequence[str],
    initial_radius: float = 0.0004,
) -> DataFrame:
    """Join each distinct ``point`` to its nearest segment, from ``a`` to ``b``, and add the ``distance``.

    A grid join matches the points that have a segment within ``initial_radius``, which only affects
    performance. The rest search a bounding-box pyramid top-down, keeping at each level only the cells that
    may contain their nearest segment. Both inputs are scanned several times, so they should be materialized.
    """
    segment_boxes = with_columns(segments, box=planar.segment_box("a", "b"))
    points = points.select("point").distinct()

    candidates = box_join(
        segment_boxes,
        with_columns(points, box=planar.point_box("point")),
        initial_radius,
    )
    matched = materialize(
        _select_closest(candidates, tie_order).where(
            f"distance <= {double(initial_radius)}"
        ),
        "nearest",
    )
    unmatched = materialize(points.join(matched, "point", "left_anti"), "remote")
    if unmatched.isEmpty() or segments.isEmpty():
        return matched
    return matched.unionByName(
        _select_closest(_search_pyramid(unmatched, segment_boxes), tie_order).select(
            *matched.columns
        )
    )


def _select_closest(candidates: DataFrame, tie_order: Sequence[str]) -> DataFrame:
    with_distance = with_columns(
        candidates, distance=planar.point_segment_distance("point", "a", "b")
    )
    return first_per_key(
        min_with_ties(with_distance, ["point"], "distance", EPSILON),
        ["point"],
        tie_order,
    )


def _search_pyramid(points: DataFrame, segments: DataFrame) -> DataFrame:
    """Join each point to the segments in the leaf cells that may contain its nearest segment."""
    segments = with_columns(segments, **_cell_exprs("a", 0))
    frontier = with_columns(
        points, bound="double('inf')", **_cell_exprs("point", _TOP_LEVEL)
    )
    within_bound = f"{_distance_lower_bound('point', 'box')} <= bound + {_TOLERANCE}"
    for level in reversed(_build_pyramid(segments)):
        children = level.selectExpr(
            "*",
            *(
                f"shiftright(child_{axis}, {_BITS_PER_LEVEL}) AS cell_{axis}"
                for axis in "xy"
            ),
        )
        frontier = (
            look_up(frontier, children, ["cell_x", "cell_y"])
            .where(within_bound)
            .selectExpr(
                "point",
                "child_x AS cell_x",
                "child_y AS cell_y",
                "box",
                f"min({_distance_upper_bound('point', 'box')}) {window_clause(['point'])} AS bound",
            )
            .where(within_bound)
            .drop("box")
        )
    return look_up(frontier, segments, ["cell_x", "cell_y"])


def _cell_exprs(point: str, level: int) -> dict[str, str]:
    width = double(_LEAF_WIDTH * 2 ** (_BITS_PER_LEVEL * level))
    return {
        f"cell_{axis}": f"floor(({point}.{axis} - ({_ORIGIN})) / {width})"
        for axis in "xy"
    }


def _build_pyramid(segments: DataFrame) -> list[DataFrame]:
    """Return each level's non-empty cells, leaves first, with the bounding box of the segments starting in each.

    Levels are written separately so that the small upper levels, which every point visits, can be broadcast.
    """
    leaves = aggregate_by(
        segments, ["cell_x", "cell_y"], box=planar.enclosing_box("box")
    )
    ancestors = leaves.selectExpr(
        "*", f"explode(sequence(0, {_TOP_LEVEL - 1})) AS level"
    ).selectExpr(
        "level",
        "box",
        *(
            f"shiftright(cell_{axis}, level * {_BITS_PER_LEVEL}) AS child_{axis}"
            for axis in "xy"
        ),
    )
    cells = aggregate_by(
        ancestors, ["level", "child_x", "child_y"], box=planar.enclosing_box("box")
    )
    folder = create_scratch_folder(cells.sparkSession, "pyramid")
    cells.write.mode("append").partitionBy("level").parquet(folder)
    reader = cells.sparkSession.read.schema(cells.drop("level").schema)
    return [reader.parquet(f"{folder}/level={level}") for level in range(_TOP_LEVEL)]


def _distance_lower_bound(point: str, box: str) -> str:
    """Return SQL for a lower bound on the distance from the point to any segment in the box."""
    return planar.norm(
        *(
            f"greatest({box}.{axis}min - {point}.{axis}, {point}.{axis} - {box}.{axis}max, 0D)"
            for axis in "xy"
        )
    )


def _distance_upper_bound(point: str, box: str) -> str:
    """Return SQL for an upper bound on the nearest segment's distance, given that a segment touches each box edge."""
    near, far = (
        {
            axis: f"{sql_function}(abs({point}.{axis} - {box}.{axis}min), abs({point}.{axis} - {box}.{axis}max))"
            for axis in "xy"
        }
        for sql_function in ("least", "greatest")
    )
    return (
        f"least({planar.norm(near['x'], far['y'])}, {planar.norm(far['x'], near['y'])})"
    )
