"""SQL expression builders for lines and rings, represented as arrays of points."""

from collections.abc import Callable

from curbline.functions import planar
from curbline.functions.expressions import double, struct

MICRODEGREES_PER_DEGREE = 1_000_000
MIN_RING_POINTS = 4


def map_segments(line: str, segment_fn: Callable[[str, str], str]) -> str:
    """Return an array of ``segment_fn(start, end)`` for every pair of consecutive vertices."""
    segment_expr = segment_fn(f"{line}[segment_index]", "segment_end")
    return f"transform(slice({line}, 2, size({line})), (segment_end, segment_index) -> {segment_expr})"


def segments(line: str) -> str:
    """Return a line's segments as structs of a 1-based ``segment_no`` and the endpoints ``a`` and ``b``."""
    return map_segments(
        line, lambda a, b: struct(segment_no="segment_index + 1", a=a, b=b)
    )


def total(values: str) -> str:
    """Sum an array of doubles from left to right."""
    return f"aggregate({values}, 0D, (so_far, value) -> so_far + value)"


def length(line: str, distance_fn: Callable[[str, str], str] = planar.distance) -> str:
    """Return the length of a line, or 0 if it has no segments."""
    return total(map_segments(line, distance_fn))


def locate_segment_at_distance(segment_lengths: str, target_distance: str) -> str:
    """Find the first segment at which the cumulative length reaches the target distance.

    Returns a struct with ``segment``, the segment's 0-based index, and ``walked``, the distance
    along the line to its start.
    """
    cumulative_length = "state.reached + step"
    advance_state = struct(
        segment="state.segment + 1", walked=cumulative_length, reached=cumulative_length
    )
    found_state = struct(
        segment="state.segment", walked="state.walked", reached=cumulative_length
    )
    initial_state = struct(segment="0", walked="0D", reached="0D")
    return f"aggregate({segment_lengths}, {initial_state}, (state, step) -> IF({cumulative_length} < {target_distance}, {advance_state}, {found_state}))"


def remove_repeated_vertices(line: str) -> str:
    """Remove consecutive duplicate vertices from a line."""
    return f"filter({line}, (vertex, i) -> NOT (vertex <=> get({line}, i - 1)))"


def bounding_box(line: str) -> str:
    """Return the bounding box of a line; its bounds are null if the line has no vertices."""
    return struct(
        xmin=f"array_min({line}.x)",
        ymin=f"array_min({line}.y)",
        xmax=f"array_max({line}.x)",
        ymax=f"array_max({line}.y)",
    )


def signed_area(ring: str) -> str:
    """Return the area of a closed ring by the shoelace formula, negative if the ring is clockwise.

    Coordinates are taken relative to the first vertex to preserve precision for small rings far
    from the origin.
    """
    x0, y0 = f"{ring}[0].x", f"{ring}[0].y"
    cross_products = map_segments(
        ring,
        lambda a, b: f"({a}.x - {x0}) * ({b}.y - {y0}) - ({b}.x - {x0}) * ({a}.y - {y0})",
    )
    return f"({total(cross_products)} / 2)"


def ring_contains(ring: str, point: str) -> str:
    """Test whether a closed ring contains the point, using the even-odd rule."""
    crossings = map_segments(ring, lambda a, b: planar.crosses_ray(point, a, b))
    return f"aggregate({crossings}, false, (inside, crossed) -> inside != crossed)"


def densify(line: str, step: float) -> str:
    """Insert vertices at intervals of ``step`` from the start of each segment."""

    def densify_segment(a: str, b: str) -> str:
        segment_length = planar.distance(a, b)
        offset = f"n * {double(step)}"
        step_indices = f"sequence(0L, floor({segment_length} / {double(step)}))"
        interior_indices = f"filter({step_indices}, n -> n > 0 AND {segment_length} - {offset} > {double(planar.EPSILON)})"
        return f"array_append(transform({interior_indices}, n -> {planar.interpolate_point(a, b, f'{offset} / {segment_length}')}), {b})"

    return (
        f"concat(slice({line}, 1, 1), flatten({map_segments(line, densify_segment)}))"
    )


def pack_line(line: str) -> str:
    """Encode a line as a flat array of x and y values in integer microdegrees, truncated toward zero."""
    scale = double(MICRODEGREES_PER_DEGREE)
    return f"flatten(transform({line}, vertex -> array(int(vertex.x * {scale}), int(vertex.y * {scale}))))"


def unpack_line(packed: str) -> str:
    """Decode a line encoded by :func:`pack_line`."""
    scale = double(MICRODEGREES_PER_DEGREE)
    vertex = struct(x=f"{packed}[2 * i] / {scale}", y=f"{packed}[2 * i + 1] / {scale}")
    return f"transform(slice({packed}, 1, int(size({packed}) / 2)), (unused, i) -> {vertex})"
