"""Assemble polygons from the ungrouped ``rings`` of shapes.

Each shape is a single row, so validating, assembling and measuring it needs no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from curbline.functions import geohash, lines
from curbline.functions.expressions import let, struct
from curbline.functions.planar import (
    boxes_intersect,
    distance,
    distance_3d,
    is_valid_coordinate,
    point_box,
)
from curbline.functions.ring_nesting import nest_rings
from curbline.operators.frames import with_columns, with_columns_no_pushdown
from curbline.operators.sizing import repartition_if_small

# Shapes with up to this many rings use pairwise comparison in SQL. Only larger ones use the Python sweep-line UDF.
FEW_RINGS = 32


def _ring_validation_error(ring: str) -> str:
    is_open = " OR ".join(
        f"{ring}[0].{axis} != element_at({ring}, -1).{axis}" for axis in "xy"
    )
    has_too_few_points = f"size({ring}) < {lines.MIN_RING_POINTS}"
    return f"CASE WHEN {has_too_few_points} THEN 'too_few_points' WHEN {is_open} THEN 'not_closed' END"


def validate_rings(shapes: DataFrame) -> DataFrame:
    """Return one row per ring with its validation error in ``problem``, or its orientation if it is valid.

    A shape without rings yields a single row with ``ring_no`` 0.
    """
    rings = shapes.selectExpr("shape_id", "posexplode_outer(rings) AS (i, ring)")
    return with_columns(
        rings, problem=f"IF(ring IS NULL, 'no_rings', {_ring_validation_error('ring')})"
    ).selectExpr(
        "shape_id",
        "coalesce(i + 1, 0) AS ring_no",
        "coalesce(array_size(ring), 0) AS n_points",
        "problem",
        f"IF(problem IS NULL, {lines.signed_area('ring')} < 0, NULL) AS clockwise",
    )


def assemble_polygons(shapes: DataFrame) -> DataFrame:
    """Replace ``rings`` with the valid rings, each assigned to a polygon.

    Each ring becomes a struct of ``ring_no``, ``polygon_no``, ``role``, ``orphan``, signed ``area``
    and ``points``. Clockwise rings are shells, as is a shape's only valid ring. Any other ring is a hole
    of the first shell containing its first or second vertex, or else an orphan that is promoted to a shell.
    """
    ring_struct = struct(
        ring_no="i + 1",
        area=lines.signed_area("ring"),
        box=lines.bounding_box("ring"),
        points="ring",
    )
    valid_rings = f"filter(transform(rings, (ring, i) -> {ring_struct}), ring -> {_ring_validation_error('ring.points')} IS NULL)"
    is_large = f"coalesce(size(rings), 0) > {FEW_RINGS}"
    small_shapes = with_columns_no_pushdown(
        repartition_if_small(shapes.where(f"NOT {is_large}"), "shape_id"),
        valid=f"coalesce({valid_rings}, array())",
    )
    # Rebalancing coalesces the large shapes into a few tasks. Only projections may follow it, so that Spark can
    # detect an empty result and avoid starting a Python worker.
    large_shapes = with_columns(
        shapes.where(is_large).hint("rebalance"), valid=valid_rings
    )
    large_numbered = large_shapes.drop("rings").withColumn(
        "numbers", nest_rings("valid")
    )
    numbered = with_columns_no_pushdown(
        small_shapes.drop("rings"), numbers=_polygon_numbers_expr()
    ).union(large_numbered)
    assembled_ring = struct(
        ring_no="ring.ring_no",
        polygon_no="abs(numbers[i])",
        role="IF(numbers[i] > 0, 'shell', 'hole')",
        orphan="numbers[i] > 0 AND NOT (ring.area < 0 OR size(valid) = 1)",
        area="ring.area",
        points="ring.points",
    )
    assembled = with_columns_no_pushdown(
        numbered, rings=f"transform(valid, (ring, i) -> {assembled_ring})"
    )
    return assembled.drop("valid", "numbers")


def _polygon_numbers_expr() -> str:
    """Build a SQL expression for the polygon number of each ring in ``valid``, negated for holes."""

    def contains_ring(shell: str, ring: str) -> str:
        return " OR ".join(
            f"({boxes_intersect(f'{shell}.box', point_box(vertex))} AND {lines.ring_contains(f'{shell}.points', vertex)})"
            for vertex in (f"{ring}.points[0]", f"{ring}.points[1]")
        )

    # Shells are stored as indices into the valid rings, ordered by polygon number.
    ring_indices = "transform(valid, (ring, i) -> i)"
    has_shell = f"exists(known, s -> {contains_ring('valid[s]', 'valid[i]')})"
    shell_indices = f"""aggregate(
        filter({ring_indices}, i -> valid[i].area >= 0),
        filter({ring_indices}, i -> valid[i].area < 0),
        (known, i) -> IF({has_shell}, known, array_append(known, i)))"""
    parent_shell_no = f"array_position(transform(shells, s -> {contains_ring('valid[s]', 'ring')}), true)"
    polygon_no = f"int(IF(array_contains(shells, i), array_position(shells, i), -{parent_shell_no}))"
    return let(f"transform(valid, (ring, i) -> {polygon_no})", shells=shell_indices)


def explode_polygon_rings(shapes: DataFrame) -> DataFrame:
    """Return one row per ring from :func:`assemble_polygons`, with its ``shape_id``."""
    return assemble_polygons(shapes).selectExpr("shape_id", "inline(rings)")


def measure_shapes(shapes: DataFrame) -> DataFrame:
    """Compute each shape's polygon, hole and point counts, area and perimeter, handling holes and multipolygons."""
    areas = "transform(rings, ring -> IF(ring.role = 'shell', 1, -1) * abs(ring.area))"
    perimeters = f"transform(rings, ring -> {lines.length('ring.points')})"
    return assemble_polygons(shapes).selectExpr(
        "shape_id",
        "size(array_remove(rings.role, 'hole')) AS n_polygons",
        "size(array_remove(rings.role, 'shell')) AS n_holes",
        "aggregate(rings, 0, (n, ring) -> n + size(ring.points)) AS n_points",
        f"{lines.total(areas)} AS area",
        f"{lines.total(perimeters)} AS perimeter",
    )


def compute_perimeters(records: DataFrame) -> DataFrame:
    """Replace ``parts``, whose vertices have a ``z`` ordinate, with ``n_rings`` and the 2D and 3D perimeters.

    Shells and holes both count toward the perimeter, so no polygon assembly is needed. Closure is checked on x and y only.
    """

    def perimeter_expr(distance_fn: Callable[[str, str], str]) -> str:
        return lines.total(
            f"transform(valid, ring -> {lines.length('ring', distance_fn)})"
        )

    valid_rings = f"filter(parts, ring -> {_ring_validation_error('ring')} IS NULL)"
    validated = with_columns_no_pushdown(
        records, valid=f"coalesce({valid_rings}, array())"
    )
    perimeters = {
        "perimeter_2d": perimeter_expr(distance),
        "perimeter_3d": perimeter_expr(distance_3d),
    }
    return with_columns(validated, n_rings="size(valid)", **perimeters).drop(
        "parts", "valid"
    )


def force_orientation(rings: DataFrame) -> DataFrame:
    """Orient the rings from :func:`explode_polygon_rings` so that shells are clockwise and holes counter-clockwise."""
    return with_columns(rings, reversed="(role = 'shell') != (area < 0)").selectExpr(
        "shape_id",
        "ring_no",
        "polygon_no",
        "role",
        "reversed",
        "IF(reversed, reverse(points), points) AS points",
    )


def compute_shape_geohashes(shapes: DataFrame) -> DataFrame:
    """Geohash the centre of each shape's bounding box, at a precision derived from the size of the box."""
    with_boxes = with_columns_no_pushdown(
        with_columns(shapes, points="flatten(rings)"), box=lines.bounding_box("points")
    )
    is_valid_box = f"{is_valid_coordinate('box.xmin', 'box.ymin')} AND {is_valid_coordinate('box.xmax', 'box.ymax')}"
    with_centres = with_columns(
        with_boxes,
        n_chars=f"IF({is_valid_box}, {geohash.geohash_length_for_box('box')}, NULL)",
        x="(box.xmin + box.xmax) / 2",
        y="(box.ymin + box.ymax) / 2",
    )
    return with_centres.selectExpr(
        "shape_id", "n_chars", f"left({geohash.geohash('x', 'y')}, n_chars) AS geohash"
    )
