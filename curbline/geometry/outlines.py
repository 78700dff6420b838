"""Shapes prepared for spatial joins."""

from pyspark.sql import DataFrame

from curbline.functions.expressions import let, struct
from curbline.geometry.duplicates import rings_digest
from curbline.geometry.polygons import assemble_polygons
from curbline.operators.concurrency import run_concurrently
from curbline.operators.frames import first_per_key, aggregate_by, with_columns
from curbline.operators.lookups import left_join_lookup, look_up
from curbline.operators.scratch import materialize


class Outlines:
    """Shapes deduplicated by geometry, so that each distinct geometry is assembled and joined only once.

    ``outline_id`` is the lowest ``shape_id`` with a given geometry. ``polygons`` holds the assembled
    ``rings`` per ``outline_id`` and ``polygon_no``, and ``shapes`` maps each shape to its outline.
    """

    def __init__(self, shapes: DataFrame):
        hashed_shapes = with_columns(
            shapes.where("size(rings) > 0"), digest=rings_digest("rings")
        )
        unique_shapes = first_per_key(hashed_shapes, ["digest"], ["shape_id"]).select(
            "shape_id", "rings"
        )
        self.polygons, self.shapes = run_concurrently(
            shapes.sparkSession,
            lambda: materialize(
                _split_polygons(assemble_polygons(unique_shapes)), "polygons"
            ),
            lambda: _assign_outline_ids(
                materialize(
                    hashed_shapes.select("digest", "shape_id", "kind"), "digests"
                )
            ),
        )

    def borders(self) -> DataFrame:
        """Return the boundary segments, from ``a`` to ``b``, of all rings of each ``outline_id``."""
        return explode_ring_segments(self.polygons).select("outline_id", "a", "b")

    def for_each_shape(self, outline_results: DataFrame) -> DataFrame:
        """Expand rows keyed by ``outline_id`` to one row per matching shape, adding ``shape_id`` and ``kind``."""
        return look_up(outline_results, self.shapes, ["outline_id"]).drop("outline_id")


def _assign_outline_ids(hashed_shapes: DataFrame) -> DataFrame:
    outline_ids = aggregate_by(hashed_shapes, ["digest"], outline_id="min(shape_id)")
    return materialize(
        left_join_lookup(hashed_shapes, outline_ids, "digest").select(
            "outline_id", "shape_id", "kind"
        ),
        "shapes",
    )


def _split_polygons(assembled: DataFrame) -> DataFrame:
    """Return one row per polygon. Each shape's rings are sorted once, then sliced where ``polygon_no`` changes."""
    polygon_slice = (
        "slice(places, start + 1, coalesce(get(starts, n + 1), size(places)) - start)"
    )
    polygon = struct(
        polygon_no="n + 1", rings=f"transform({polygon_slice}, place -> rings[place.i])"
    )
    polygons = let(
        f"transform(starts, (start, n) -> {polygon})",
        places=f"sort_array(transform(rings, (ring, i) -> {struct(polygon='ring.polygon_no', i='i')}))",
        starts="filter(transform(places, (place, i) -> i), i -> NOT places[i].polygon <=> get(places, i - 1).polygon)",
    )
    return assembled.selectExpr("shape_id AS outline_id", f"inline({polygons})")


def explode_ring_segments(polygons: DataFrame) -> DataFrame:
    """Explode ``rings`` into one row per segment, from ``a`` to ``b``, with its ``ring_no`` and ``role``."""
    rings = polygons.selectExpr(
        "* EXCEPT (rings)", "explode(rings) AS ring"
    ).selectExpr("* EXCEPT (ring)", "ring.ring_no", "ring.role", "ring.points")
    segment_ends = rings.selectExpr("*", "posexplode(points) AS (i, b)").where("i > 0")
    return with_columns(segment_ends, a="get(points, i - 1)").drop("points", "i")
