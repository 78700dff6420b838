"""Detect routes and shapes with exactly duplicated geometry.

Geometries are compared by SHA-256 digests of their exact coordinates, so neither a long route nor
a large group of duplicates is ever collected in a single task.
"""

from pyspark.sql import DataFrame

from curbline.geometry.routes import LINE_KEY, ORDINATES, build_route_segments
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.lookups import left_join_lookup
from curbline.operators.scratch import materialize

# Hex digits per chunk. A multiset of digests is combined by summing each of the first three chunks separately.
_DIGEST_CHUNK_DIGITS = 15


def compute_route_digests(vertices: DataFrame) -> DataFrame:
    """Compute a digest per route that depends on vertex order but not on the order of the route's lines."""
    segment_digests = with_columns(
        build_route_segments(vertices),
        digest=_digest(f"struct(segment_no, {_normalized_ordinates('a', ORDINATES)})"),
    )
    line_digests = aggregate_by(
        segment_digests, LINE_KEY, digest=_unordered_digest("digest")
    )
    route_digests = aggregate_by(
        line_digests, ["route_id"], digest=_unordered_digest("digest")
    )
    return route_digests.selectExpr("'route' AS layer", "route_id AS geom_id", "digest")


def compute_shape_digests(shapes: DataFrame) -> DataFrame:
    """Compute a digest for each shape with at least one ring."""
    with_rings = shapes.where("size(rings) > 0")
    return with_rings.selectExpr(
        "'shape' AS layer", "shape_id AS geom_id", f"{rings_digest('rings')} AS digest"
    )


def rings_digest(rings: str) -> str:
    """Return SQL for a digest of a shape's rings that depends on both ring order and vertex order."""
    return _digest(
        f"transform({rings}, ring -> transform(ring, vertex -> {_normalized_ordinates('vertex', 'xy')}))"
    )


def find_duplicates(digests: DataFrame) -> DataFrame:
    """Label each geometry with ``kept_id``, the lowest id among identical geometries in its layer, and ``n_copies``."""
    layer_digests = materialize(
        with_columns(digests, digest="concat(layer, digest)"), "digests"
    )
    duplicate_groups = aggregate_by(
        layer_digests, ["digest"], kept_id="min(geom_id)", n_copies="count(*)"
    ).where("n_copies > 1")
    return left_join_lookup(
        layer_digests, materialize(duplicate_groups, "copies"), "digest"
    ).selectExpr(
        "layer",
        "geom_id",
        "coalesce(kept_id, geom_id) AS kept_id",
        "coalesce(n_copies, 1) AS n_copies",
    )


def _normalized_ordinates(vertex: str, ordinates: tuple[str, ...] | str) -> str:
    """Return SQL for the ordinates as an array. Adding zero normalizes -0.0 to 0.0."""
    return f"array({', '.join(f'{vertex}.{name} + 0D' for name in ordinates)})"


def _digest(value: str) -> str:
    return f"coalesce(sha2(to_json({value}), 256), '')"


def _unordered_digest(digest: str) -> str:
    """Return a SQL aggregate that combines a group's digests regardless of order. Sums allow map-side aggregation."""
    chunk_sums = (
        f"sum(CAST(conv(substr({digest}, {1 + chunk_index * _DIGEST_CHUNK_DIGITS}, {_DIGEST_CHUNK_DIGITS}), 16, 10) AS decimal(28, 0)))"
        for chunk_index in range(3)
    )
    return _digest(f"array({', '.join(chunk_sums)})")
