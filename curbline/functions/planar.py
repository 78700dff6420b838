"""SQL expressions for the planar geometry of points, segments and bounding boxes.

A point is a struct with ``x`` and ``y``; a box is a struct of ``xmin, ymin, xmax, ymax``.
"""

from curbline.functions.expressions import double, struct

# Floating-point tolerance for comparing lengths, in degrees.
EPSILON = 1e-12

BOX_SIDES = ("xmin", "ymin", "xmax", "ymax")


def is_valid_coordinate(lon: str, lat: str) -> str:
    """Check that both coordinates are non-null and in range. The result is never null."""
    return f"coalesce(abs({lon}) <= 180 AND abs({lat}) <= 90, false)"


def norm(*components: str) -> str:
    """Return the Euclidean norm of a vector."""
    return (
        "sqrt("
        + " + ".join(f"({component}) * ({component})" for component in components)
        + ")"
    )


def distance(a: str, b: str) -> str:
    """Return the Euclidean distance between two points."""
    return norm(f"{b}.x - {a}.x", f"{b}.y - {a}.y")


def distance_3d(a: str, b: str) -> str:
    """Return the 3D distance between two points, falling back to 2D if either ``z`` is null."""
    return norm(f"{b}.x - {a}.x", f"{b}.y - {a}.y", f"coalesce({b}.z - {a}.z, 0D)")


def longitude_scale(a: str, b: str) -> str:
    """Return the length ratio of a degree of longitude to a degree of latitude at the midpoint of two points."""
    return f"cos(radians(({a}.y + {b}.y) / 2))"


def scaled_distance(a: str, b: str) -> str:
    """Return the distance between two nearby points in degrees of latitude."""
    return norm(f"({b}.x - {a}.x) * {longitude_scale(a, b)}", f"{b}.y - {a}.y")


def azimuth(a: str, b: str) -> str:
    """Return the bearing from ``a`` to ``b`` in radians clockwise from north, or null if they are equal."""
    angle = f"pmod(atan2({b}.x - {a}.x, {b}.y - {a}.y), 2 * pi())"
    return f"IF({a}.x = {b}.x AND {a}.y = {b}.y, NULL, {angle})"


def interpolate_ordinate(a: str, b: str, fraction: str, ordinate: str) -> str:
    """Linearly interpolate one ordinate at ``fraction`` of the way from ``a`` to ``b``."""
    return f"({a}.{ordinate} + ({fraction}) * ({b}.{ordinate} - {a}.{ordinate}))"


def interpolate_point(a: str, b: str, fraction: str) -> str:
    """Linearly interpolate the point at ``fraction`` of the way from ``a`` to ``b``."""
    return struct(
        x=interpolate_ordinate(a, b, fraction, "x"),
        y=interpolate_ordinate(a, b, fraction, "y"),
    )


def side_of(point: str, a: str, b: str) -> str:
    """Return 1 if the point is left of the line from ``a`` through ``b``, -1 if right, and 0 if collinear."""
    return f"signum(({b}.x - {a}.x) * ({point}.y - {a}.y) - ({b}.y - {a}.y) * ({point}.x - {a}.x))"


def closest_point_fraction(point: str, a: str, b: str) -> str:
    """Project the point onto the segment and return its fractional position, clamped to [0, 1]."""
    dx, dy = f"({b}.x - {a}.x)", f"({b}.y - {a}.y)"
    projection = f"try_divide(({point}.x - {a}.x) * {dx} + ({point}.y - {a}.y) * {dy}, {dx} * {dx} + {dy} * {dy})"
    return f"least(1D, greatest(0D, {projection}))"


def point_segment_distance(point: str, a: str, b: str) -> str:
    """Return the minimum distance between a point and the segment from ``a`` to ``b``."""
    fraction = closest_point_fraction(point, a, b)
    return norm(
        *(
            f"{point}.{axis} - {a}.{axis} - {fraction} * ({b}.{axis} - {a}.{axis})"
            for axis in "xy"
        )
    )


def segment_distance(a: str, b: str, c: str, d: str) -> str:
    """Return the minimum distance between the segments ``a``-``b`` and ``c``-``d``, or 0 if they intersect."""
    # For collinear segments the orientation tests are floating-point noise, so check the bounding boxes too.
    segments_cross = (
        f"{boxes_intersect(segment_box(a, b), segment_box(c, d))}"
        f" AND {side_of(c, a, b)} * {side_of(d, a, b)} < 0 AND {side_of(a, c, d)} * {side_of(b, c, d)} < 0"
    )
    endpoint_distances = [
        point_segment_distance(*points)
        for points in ((a, c, d), (b, c, d), (c, a, b), (d, a, b))
    ]
    return f"least(IF({segments_cross}, 0D, NULL), {', '.join(endpoint_distances)})"


def zero_if_negligible(length: str) -> str:
    """Return the length, or 0 if it is below the floating-point tolerance."""
    return f"IF({length} < {double(EPSILON)}, 0D, {length})"


def crosses_ray(point: str, a: str, b: str) -> str:
    """Check whether the segment crosses a ray cast east from the point.

    The segment's lower endpoint is inclusive and its upper endpoint exclusive, so adjacent polygons
    never both contain a point on their shared boundary.
    """
    crossing_x = interpolate_ordinate(
        a, b, f"try_divide({point}.y - {a}.y, {b}.y - {a}.y)", "x"
    )
    return (
        f"(({a}.y <= {point}.y) != ({b}.y <= {point}.y) AND {point}.x < {crossing_x})"
    )


def point_box(point: str) -> str:
    """Return the bounding box of a single point."""
    return struct(
        xmin=f"{point}.x", ymin=f"{point}.y", xmax=f"{point}.x", ymax=f"{point}.y"
    )


def segment_box(a: str, b: str) -> str:
    """Return the bounding box of the segment from ``a`` to ``b``."""
    return struct(
        xmin=f"least({a}.x, {b}.x)",
        ymin=f"least({a}.y, {b}.y)",
        xmax=f"greatest({a}.x, {b}.x)",
        ymax=f"greatest({a}.y, {b}.y)",
    )


def padded_box(box: str, margin: float) -> str:
    """Expand a box by ``margin`` on every side."""
    pad = double(margin)
    return struct(
        xmin=f"{box}.xmin - {pad}",
        ymin=f"{box}.ymin - {pad}",
        xmax=f"{box}.xmax + {pad}",
        ymax=f"{box}.ymax + {pad}",
    )


def enclosing_box(box: str) -> str:
    """Return an aggregate expression for the bounding box of all boxes in a group."""
    return struct(
        xmin=f"min({box}.xmin)",
        ymin=f"min({box}.ymin)",
        xmax=f"max({box}.xmax)",
        ymax=f"max({box}.ymax)",
    )


def boxes_intersect(first: str, second: str) -> str:
    """Check whether two boxes overlap or touch."""
    return (
        f"({first}.xmin <= {second}.xmax AND {second}.xmin <= {first}.xmax"
        f" AND {first}.ymin <= {second}.ymax AND {second}.ymin <= {first}.ymax)"
    )


def box_distance(first: str, second: str) -> str:
    """Return the minimum distance between two boxes, or 0 if they intersect."""
    gaps = (
        f"greatest({first}.{axis}min - {second}.{axis}max, {second}.{axis}min - {first}.{axis}max, 0D)"
        for axis in "xy"
    )
    return norm(*gaps)


def shift_longitude(x: str) -> str:
    """Convert a longitude between the [-180, 180] and [0, 360] conventions, in either direction."""
    return (
        f"CASE WHEN {x} < 0 THEN {x} + 360 WHEN {x} > 180 THEN {x} - 360 ELSE {x} END"
    )
