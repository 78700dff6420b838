"""Distance joins between points, lines and polygons. Distances are planar, in degrees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbline.functions import planar
from curbline.functions.expressions import double, string_array, struct
from curbline.functions.planar import EPSILON
from curbline.geometry.containment import join_points_to_outlines
from curbline.geometry.edges import explode_edge_segments
from curbline.geometry.outlines import Outlines
from curbline.geometry.routes import build_route_segments
from curbline.operators.box_trees import find_closest_segments
from curbline.operators.concurrency import run_concurrently
from curbline.operators.frames import (
    first_per_key,
    min_with_ties,
    aggregate_by,
    with_columns,
)
from curbline.operators.grid import box_join
from curbline.operators.lookups import left_join_lookup, look_up
from curbline.operators.scratch import materialize, materialize_concurrently


def points_near_places(
    points: DataFrame, places: DataFrame, radius: float
) -> DataFrame:
    """Join each row's ``point`` to every place whose centre is strictly within ``radius``."""
    centres = places.where("lon IS NOT NULL AND lat IS NOT NULL").selectExpr(
        "zip", "city", f"{struct(x='double(lon)', y='double(lat)')} AS centre"
    )
    candidates = box_join(
        _add_point_boxes(materialize(points, "points"), "point"),
        _add_point_boxes(centres, "centre"),
        radius,
    )
    distances = with_columns(
        candidates, distance=planar.distance("point", "centre")
    ).drop("centre")
    return distances.where(f"distance < {double(radius - EPSILON)}")


def find_nearest_shapes(
    points: DataFrame, outlines: Outlines, max_distance: float
) -> DataFrame:
    """Add ``shape_id`` and ``distance`` of the nearest shape within ``max_distance`` of each ``point``, or nulls."""
    distinct_points = materialize(points.select("point").distinct(), "points")
    candidates, contained = run_concurrently(
        points.sparkSession,
        lambda: box_join(
            _add_point_boxes(distinct_points, "point"),
            _add_segment_boxes(outlines.borders()),
            max_distance,
        ),
        lambda: join_points_to_outlines(distinct_points, outlines),
    )
    segment_distances = with_columns(
        candidates, distance=planar.point_segment_distance("point", "a", "b")
    )
    distances = _aggregate_min_distances(
        segment_distances, ["point", "outline_id"], max_distance, contained
    )
    nearest = first_per_key(
        min_with_ties(distances, ["point"], "distance", EPSILON),
        ["point"],
        ["outline_id"],
    )
    return left_join_lookup(
        points,
        materialize(nearest.withColumnRenamed("outline_id", "shape_id"), "nearest"),
        "point",
    )


def find_routes_near_streets(
    vertices: DataFrame, streets: DataFrame, max_distance: float
) -> DataFrame:
    """Return route-street pairs within ``max_distance``, with their ``distance``. Single-vertex lines count as points."""
    segments = materialize(_build_route_segments(vertices).drop("is_first"), "segments")
    return _aggregate_min_distances(
        _compute_segment_distances(
            explode_edge_segments(streets), segments, max_distance
        ),
        ["route_id", "tlid"],
        max_distance,
    )


def find_shapes_nearest_to_routes(
    vertices: DataFrame, outlines: Outlines, kinds: Sequence[str]
) -> DataFrame:
    """Return the ``shape_id`` and ``distance`` of the nearest shape per route and ``kind``, with no distance limit.

    A route that intersects a shape has distance 0. Ties go to the lowest id, and a kind with no shapes yields nulls.
    """
    selected_shapes = outlines.shapes.where(outlines.shapes.kind.isin(*kinds))
    segments, shapes = materialize_concurrently(
        segments=_build_route_segments(vertices),
        kinds=aggregate_by(
            selected_shapes, ["outline_id", "kind"], shape_id="min(shape_id)"
        ),
    )

    def find_containing_shapes() -> DataFrame:
        start_points = segments.where("is_first").selectExpr("route_id", "a AS point")
        matches = look_up(
            join_points_to_outlines(start_points, outlines), shapes, ["outline_id"]
        )
        return materialize(
            aggregate_by(matches, ["route_id", "kind"], shape_id="min(shape_id)"),
            "containers",
        )

    def build_boundary_segments() -> DataFrame:
        shape_segments = look_up(outlines.borders(), shapes, ["outline_id"])
        return materialize(
            shape_segments.selectExpr("kind AS tree", "shape_id AS label", "a", "b"),
            "borders",
        )

    contained, boundaries = run_concurrently(
        vertices.sparkSession, find_containing_shapes, build_boundary_segments
    )
    route_kinds = (
        segments.select("route_id")
        .distinct()
        .selectExpr("route_id", f"explode({string_array(kinds)}) AS kind")
    )
    tree_pairs = route_kinds.join(contained, ["route_id", "kind"], "left").selectExpr(
        "route_id AS left_tree",
        "kind AS right_tree",
        "IF(shape_id IS NULL, double('inf'), 0) AS bound",
    )
    closest_segments = find_closest_segments(
        tree_pairs,
        segments.selectExpr("route_id AS tree", "0 AS label", "a", "b"),
        boundaries,
    )
    candidates = contained.selectExpr("*", "0D AS distance").union(
        closest_segments.drop("left_label")
    )
    distances = aggregate_by(
        candidates, ["route_id", "kind", "shape_id"], distance="min(distance)"
    )
    nearest = aggregate_by(
        min_with_ties(distances, ["route_id", "kind"], "distance", EPSILON),
        ["route_id", "kind"],
        shape_id="min(shape_id)",
        distance=planar.zero_if_negligible("min(distance)"),
    )
    return route_kinds.join(nearest, ["route_id", "kind"], "left")


def find_streets_near_shapes(
    streets: DataFrame, outlines: Outlines, max_distance: float
) -> DataFrame:
    """Return street-shape pairs within ``max_distance``, with their ``distance`` (0 if they intersect)."""
    streets = materialize(streets.select("tlid", "the_geom"), "streets")
    segment_distances, contained = run_concurrently(
        streets.sparkSession,
        lambda: _compute_segment_distances(
            explode_edge_segments(streets), outlines.borders(), max_distance
        ),
        lambda: join_points_to_outlines(
            streets.selectExpr("tlid", "the_geom[0] AS point"), outlines
        ),
    )
    distances = _aggregate_min_distances(
        segment_distances, ["tlid", "outline_id"], max_distance, contained
    )
    return outlines.for_each_shape(distances).select("tlid", "shape_id", "distance")


def shape_neighbours(outlines: Outlines, max_distance: float) -> DataFrame:
    """Return pairs of shapes within ``max_distance``, with their ``distance`` (0 if they touch or overlap)."""
    boundaries = [
        outlines.borders().withColumnRenamed("outline_id", name)
        for name in ("lower", "higher")
    ]
    first_vertices = outlines.polygons.selectExpr(
        "outline_id AS inner_id",
        "filter(rings, ring -> ring.role = 'shell')[0].points[0] AS point",
    )
    segment_distances, contained = run_concurrently(
        first_vertices.sparkSession,
        lambda: _compute_segment_distances(*boundaries, max_distance).where(
            "lower < higher"
        ),
        lambda: join_points_to_outlines(first_vertices, outlines),
    )
    nested_pairs = contained.selectExpr(
        "least(inner_id, outline_id) AS lower",
        "greatest(inner_id, outline_id) AS higher",
    )
    self_pairs = outlines.polygons.select("outline_id", "outline_id")
    pairs = _aggregate_min_distances(
        segment_distances,
        ["lower", "higher"],
        max_distance,
        nested_pairs.union(self_pairs),
    )
    for outline_col, shape_col in (("lower", "first"), ("higher", "second")):
        pairs = look_up(
            pairs,
            outlines.shapes.select("outline_id", "shape_id").toDF(
                outline_col, shape_col
            ),
            [outline_col],
        )
    return pairs.where("lower != higher OR first < second").selectExpr(
        "least(first, second) AS shape_a",
        "greatest(first, second) AS shape_b",
        "distance",
    )


def _build_route_segments(vertices: DataFrame) -> DataFrame:
    """Return the 2D segments of all routes, with ``is_first`` marking the first segment of each line.

    A single-vertex line becomes a zero-length segment.
    """
    segments = build_route_segments(vertices).where("b IS NOT NULL OR segment_no = 1")
    a = struct(x="a.x", y="a.y")
    b = struct(x="coalesce(b.x, a.x)", y="coalesce(b.y, a.y)")
    return segments.selectExpr(
        "route_id", "segment_no = 1 AS is_first", f"{a} AS a", f"{b} AS b"
    )


def _add_point_boxes(df: DataFrame, point_col: str) -> DataFrame:
    return with_columns(df, box=planar.point_box(point_col))


def _add_segment_boxes(segments: DataFrame) -> DataFrame:
    return with_columns(segments, box=planar.segment_box("a", "b"))


def _compute_segment_distances(
    left: DataFrame, right: DataFrame, max_distance: float
) -> DataFrame:
    right_segments = _add_segment_boxes(right).withColumnsRenamed({"a": "c", "b": "d"})
    candidates = box_join(_add_segment_boxes(left), right_segments, max_distance)
    return with_columns(
        candidates, distance=planar.segment_distance("a", "b", "c", "d")
    )


def _aggregate_min_distances(
    candidates: DataFrame,
    pair_keys: Sequence[str],
    max_distance: float,
    contained: DataFrame | None = None,
) -> DataFrame:
    """Return the minimum distance of each pair within ``max_distance``. Pairs in ``contained`` have distance 0."""
    distances = candidates.select(*pair_keys, "distance")
    if contained is not None:
        distances = distances.union(contained.selectExpr(*pair_keys, "0D"))
    min_distances = aggregate_by(
        distances, pair_keys, distance=planar.zero_if_negligible("min(distance)")
    )
    return min_distances.where(f"distance <= {double(max_distance + EPSILON)}")
