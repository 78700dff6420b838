"""Operations on routes, which are stored as one row per vertex and may be arbitrarily long."""

from pyspark.sql import DataFrame

from curbline.functions import lines, planar
from curbline.functions.expressions import double, struct
from curbline.operators.frames import window_clause, aggregate_by, with_columns
from curbline.operators.scratch import materialize

LINE_KEY = ["route_id", "piece"]
ORDINATES = ("x", "y", "z", "m")
VERTEX_STRUCT = f"struct({', '.join(ORDINATES)})"

# Lines are split into chunks of this many consecutive ``seq`` values, which can be processed in separate tasks.
SEQS_PER_CHUNK = 8192

_CHUNK_KEY = [*LINE_KEY, "chunk"]
_ORDERED_VERTICES_SQL = (
    f"sort_array(collect_set(struct(seq, {VERTEX_STRUCT} AS vertex))).vertex"
)
_CHUNK_WINDOW = window_clause(LINE_KEY, ["chunk"])


def build_route_lines(vertices: DataFrame) -> DataFrame:
    """Return one row per line with its ordered ``points``, ignoring duplicate rows.

    Use this when the output needs whole lines; for measurements, use :func:`build_route_segments` instead.
    """
    return aggregate_by(vertices, LINE_KEY, points=_ORDERED_VERTICES_SQL)


def add_line_stats(route_lines: DataFrame) -> DataFrame:
    """Add each line's point count and ``closed`` flag, plus the line and point counts of its route."""
    line_stats = with_columns(
        route_lines,
        n_points="size(points)",
        closed="points[0].x = element_at(points, -1).x AND points[0].y = element_at(points, -1).y",
    )
    route_totals = aggregate_by(
        line_stats,
        ["route_id"],
        route_pieces="int(count(*))",
        route_points="sum(n_points)",
    )
    return line_stats.join(route_totals, "route_id")


def build_route_segments(vertices: DataFrame) -> DataFrame:
    """Return one row per distinct vertex ``a``, with the next vertex ``b`` and a 1-based ``segment_no``.

    ``b`` is null at the end of a line. Vertices are collected per chunk, so no task needs a whole line:
    adjacent chunks are linked by joining to a table of their offsets and boundary vertices.
    """
    chunked = with_columns(vertices, chunk=f"floor(seq / {SEQS_PER_CHUNK})")
    chunks = aggregate_by(chunked, _CHUNK_KEY, points=_ORDERED_VERTICES_SQL)
    chunk_boundaries = chunks.selectExpr(
        *_CHUNK_KEY,
        f"sum(size(points)) {_CHUNK_WINDOW} - size(points) AS vertices_before",
        f"lead(points[0]) {_CHUNK_WINDOW} AS following",
    ).where("vertices_before > 0 OR following IS NOT NULL")
    return (
        chunks.join(chunk_boundaries, _CHUNK_KEY, "left")
        .selectExpr("*", "posexplode(points) AS (i, a)")
        .selectExpr(
            *_CHUNK_KEY,
            "int(coalesce(vertices_before, 0) + i + 1) AS segment_no",
            "a",
            "coalesce(get(points, i + 1), following) AS b",
        )
    )


def route_lengths(vertices: DataFrame) -> DataFrame:
    """Compute the segment count and the 2D and 3D length of each route."""
    return aggregate_by(
        build_route_segments(vertices),
        ["route_id"],
        n_segments="count(b)",
        length_2d=f"coalesce(sum({planar.distance('a', 'b')}), 0D)",
        length_3d=f"coalesce(sum({planar.distance_3d('a', 'b')}), 0D)",
    )


def compute_ring_perimeters(vertices: DataFrame) -> DataFrame:
    """Compute ``n_rings`` and the total 2D and 3D perimeter for each route whose lines include closed rings."""
    is_closed = " AND ".join(
        f"min_by(a.{axis}, segment_no) = max_by(a.{axis}, segment_no)" for axis in "xy"
    )
    line_lengths = aggregate_by(
        build_route_segments(vertices),
        LINE_KEY,
        is_ring=f"count(*) >= {lines.MIN_RING_POINTS} AND {is_closed}",
        flat=f"sum({planar.distance('a', 'b')})",
        sloping=f"sum({planar.distance_3d('a', 'b')})",
    )
    aggregations = {
        "n_rings": "int(count(*))",
        "perimeter_2d": "sum(flat)",
        "perimeter_3d": "sum(sloping)",
    }
    return aggregate_by(line_lengths.where("is_ring"), ["route_id"], **aggregations)


def locate_by_measure(vertices: DataFrame, interval: float) -> DataFrame:
    """Interpolate the points where the measure ``m``, increasing or decreasing, is a positive multiple of ``interval``.

    A point that falls exactly on a vertex is assigned to the segment ending there.
    """
    if interval <= 0:
        raise ValueError(f"the interval must be positive, not {interval}")
    step = double(interval)
    min_m = "least(a.m, b.m)"
    max_m = "greatest(a.m, b.m)"
    first_multiple = f"greatest(1L, ceil({min_m} / {step}))"
    last_multiple = f"floor({max_m} / {step})"
    markers = (
        build_route_segments(vertices)
        .where(f"a.m != b.m AND {first_multiple} <= {last_multiple}")
        .selectExpr(
            "*", f"explode(sequence({first_multiple}, {last_multiple})) AS multiple"
        )
        .selectExpr("*", f"multiple * {step} AS m")
        .where("m != a.m OR segment_no = 1")
    )
    interpolated = [
        f"{planar.interpolate_ordinate('a', 'b', '(m - a.m) / (b.m - a.m)', name)} AS {name}"
        for name in "xyz"
    ]
    return markers.selectExpr(*LINE_KEY, "segment_no", "m", *interpolated)


def clip_to_range(
    vertices: DataFrame, ordinate: str, low: float, high: float
) -> DataFrame:
    """Clip each line to the contiguous parts where ``ordinate`` is between ``low`` and ``high``, inclusive."""
    if ordinate not in ORDINATES or low > high:
        raise ValueError(f"cannot clip {ordinate} to the range from {low} to {high}")
    lower_bound = double(low)
    upper_bound = double(high)

    def is_in_range(endpoint: str) -> str:
        return f"({endpoint}.{ordinate} >= {lower_bound} AND {endpoint}.{ordinate} <= {upper_bound})"

    def clip_endpoint(endpoint: str) -> str:
        """Build SQL for the endpoint if it is in range, or else the point where the segment crosses the nearer bound."""
        bound = f"least({upper_bound}, greatest({lower_bound}, {endpoint}.{ordinate}))"
        fraction = f"try_divide({bound} - a.{ordinate}, b.{ordinate} - a.{ordinate})"
        interpolated = {
            name: planar.interpolate_ordinate("a", "b", fraction, name)
            for name in ORDINATES
        } | {ordinate: bound}
        return f"CASE WHEN {is_in_range(endpoint)} THEN {endpoint} WHEN b.{ordinate} = {bound} THEN b ELSE {struct(**interpolated)} END"

    # A segment with a null ordinate at one endpoint, such as the last row of a line, collapses to the other endpoint.
    segments = with_columns(
        build_route_segments(vertices),
        opens=f"int(segment_no = 1 OR {is_in_range('a')} IS NOT TRUE)",
        a=f"IF(a.{ordinate} IS NULL, b, a)",
        b=f"IF(b.{ordinate} IS NULL, a, b)",
    )
    clipped = segments.where(
        f"greatest(a.{ordinate}, b.{ordinate}) >= {lower_bound} AND least(a.{ordinate}, b.{ordinate}) <= {upper_bound}"
    ).selectExpr(
        *_CHUNK_KEY,
        "segment_no",
        "opens",
        f"array({clip_endpoint('a')}, {clip_endpoint('b')}) AS ends",
    )
    clipped = materialize(clipped, "clipped")
    chunk_offsets = aggregate_by(clipped, _CHUNK_KEY, opened="sum(opens)").selectExpr(
        *_CHUNK_KEY, f"sum(opened) {_CHUNK_WINDOW} - opened AS opened_before"
    )
    numbered = with_columns(
        clipped.join(chunk_offsets, _CHUNK_KEY),
        stretch_no=f"int(opened_before + sum(opens) {window_clause(_CHUNK_KEY, ['segment_no'])})",
    )
    clipped_lines = aggregate_by(
        numbered,
        [*LINE_KEY, "stretch_no"],
        points="flatten(sort_array(collect_list(struct(segment_no, ends))).ends)",
    )
    return with_columns(clipped_lines, points=lines.remove_repeated_vertices("points"))


def shift_longitudes(vertices: DataFrame) -> DataFrame:
    """Return the distinct vertices with longitudes converted between the -180..180 and 0..360 conventions."""
    return vertices.selectExpr(
        *LINE_KEY, "seq", f"{planar.shift_longitude('x')} AS shifted_x", "y"
    ).distinct()
