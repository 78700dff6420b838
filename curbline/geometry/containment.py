"""Point-in-polygon joins between points and outlines."""

from pyspark.sql import DataFrame

from curbline.functions import lines, planar
from curbline.functions.expressions import let, struct
from curbline.geometry.outlines import Outlines, explode_ring_segments
from curbline.operators.frames import (
    aggregate_by,
    with_columns,
    with_columns_no_pushdown,
)
from curbline.operators.grid import box_join
from curbline.operators.scratch import materialize_concurrently

# Polygons are split into horizontal strips, one per _VERTICES_PER_STRIP vertices. Polygons with tall segments get
# fewer strips, so that on average a segment overlaps at most _EXTRA_STRIPS additional strips.
_VERTICES_PER_STRIP = 16
_EXTRA_STRIPS = 2


def join_points_to_outlines(points: DataFrame, outlines: Outlines) -> DataFrame:
    """Join distinct rows with a ``point`` column to the ``outline_id`` of every outline that contains the point.

    A point is inside a polygon if it is inside the shell and outside all holes. It is tested only against
    the polygon strip at its latitude, so a complex outline costs no more to test than a simple one.
    """
    points, strips = materialize_concurrently(
        points=points, strips=split_polygons_into_strips(outlines.polygons)
    )
    candidate_pairs = box_join(
        with_columns(points, box=planar.point_box("point")), strips
    )
    # Ray casting: the point is outside all holes if the sorted hole crossings form matching pairs.
    is_inside = let(
        "(size(crossed) - size(holes)) % 2 = 1 AND NOT exists("
        "transform(holes, (hole, i) -> i % 2 = 0 AND NOT hole <=> get(holes, i + 1)), unpaired -> unpaired)",
        crossed=f"filter(segments, segment -> {planar.crosses_ray('point', 'segment.a', 'segment.b')}).hole_no",
        holes="sort_array(array_remove(crossed, 0))",
    )
    flagged = with_columns_no_pushdown(
        candidate_pairs.where(f"strip = {_strip_index('point.y')}"), inside=is_inside
    )
    return flagged.where("inside").select(*points.columns, "outline_id").distinct()


def _strip_index(y: str) -> str:
    return f"least(last_strip, floor(({y} - bottom) / height))"


def split_polygons_into_strips(polygons: DataFrame) -> DataFrame:
    """Return one row per polygon strip with the ``segments`` that overlap it. Shell segments have ``hole_no`` 0."""
    ring_vertical_length = lines.length(
        "ring.points", lambda a, b: f"abs({b}.y - {a}.y)"
    )
    with_extent = with_columns_no_pushdown(
        with_columns(polygons, points="flatten(rings.points)"),
        extent=lines.bounding_box("points"),
        climb=lines.total(f"transform(rings, ring -> {ring_vertical_length})"),
    )
    max_strip_index = f"floor(try_divide({_EXTRA_STRIPS} * size(points) * (extent.ymax - extent.ymin), climb))"
    with_strip_layout = with_columns(
        with_columns(
            with_extent.where("extent.ymax > extent.ymin"),
            last_strip=f"least((size(points) - 1) div {_VERTICES_PER_STRIP}, {max_strip_index})",
        ),
        bottom="extent.ymin",
        height="(extent.ymax - extent.ymin) / (last_strip + 1)",
    )
    non_horizontal_segments = explode_ring_segments(
        with_strip_layout.drop("points", "extent")
    ).where("a.y != b.y")
    return aggregate_by(
        non_horizontal_segments.selectExpr(
            "*",
            f"explode(sequence({_strip_index('a.y')}, {_strip_index('b.y')})) AS strip",
        ),
        ["outline_id", "polygon_no", "bottom", "height", "last_strip", "strip"],
        segments="collect_list(struct(IF(role = 'shell', 0, ring_no) AS hole_no, a, b))",
        box=struct(
            xmin="min(least(a.x, b.x))",
            ymin="bottom + strip * height",
            xmax="max(greatest(a.x, b.x))",
            ymax="bottom + (strip + 1) * height",
        ),
    )
