"""Operations on street edges, whose line geometry is stored in the ``the_geom`` column."""

from pyspark.sql import DataFrame

from curbline.functions import lines, planar
from curbline.functions.expressions import double
from curbline.operators.frames import aggregate_by, with_columns


def explode_edge_segments(edges: DataFrame) -> DataFrame:
    """Return one row per segment, with ``tlid``, a 1-based ``segment_no`` and the endpoints ``a`` and ``b``."""
    vertices = edges.selectExpr(
        "tlid", "the_geom", "posexplode(the_geom) AS (segment_no, b)"
    )
    return vertices.where("segment_no > 0").selectExpr(
        "tlid", "segment_no", "get(the_geom, segment_no - 1) AS a", "b"
    )


def compute_segment_azimuths(edges: DataFrame) -> DataFrame:
    """Compute the azimuth (compass bearing) of every segment, in radians."""
    return explode_edge_segments(edges).selectExpr(
        "tlid", "segment_no", f"{planar.azimuth('a', 'b')} AS azimuth"
    )


def extract_line_substrings(edges: DataFrame, start: float, end: float) -> DataFrame:
    """Extract the part of each edge between two fractions of its length, skipping zero-length edges."""
    if not 0 <= start <= end <= 1:
        raise ValueError(f"fractions must rise from 0 to 1, but are {start} and {end}")
    with_lengths = with_columns(
        edges, lengths=lines.map_segments("the_geom", planar.distance)
    )
    with_lengths = with_columns(with_lengths, total=lines.total("lengths")).where(
        "total > 0"
    )
    start_distance = f"{double(start)} * total"
    end_distance = f"{double(end)} * total"
    epsilon = double(planar.EPSILON)
    with_locations = with_columns(
        with_lengths,
        first=lines.locate_segment_at_distance("lengths", start_distance),
        last=lines.locate_segment_at_distance("lengths", end_distance),
        before_inner=lines.locate_segment_at_distance(
            "lengths", f"{start_distance} + {epsilon}"
        )
        + ".segment",
        last_inner=lines.locate_segment_at_distance(
            "lengths", f"{end_distance} - {epsilon}"
        )
        + ".segment",
    )

    def interpolate_at(location: str, distance: str) -> str:
        fraction = f"coalesce(try_divide({distance} - {location}.walked, lengths[{location}.segment]), 0D)"
        return planar.interpolate_point(
            f"the_geom[{location}.segment]",
            f"the_geom[{location}.segment + 1]",
            fraction,
        )

    interior_vertices = "filter(the_geom, (vertex, i) -> i > before_inner AND i <= last_inner AND vertex != get(the_geom, i - 1))"
    substrings = with_columns(
        with_locations,
        points=f"concat(array({interpolate_at('first', start_distance)}), {interior_vertices}, array({interpolate_at('last', end_distance)}))",
    )
    return substrings.selectExpr(
        "tlid", "points", f"{lines.length('points')} AS length"
    )


def densify(edges: DataFrame, step: float) -> DataFrame:
    """Add vertices to every non-empty edge so that no segment is longer than ``step``."""
    if step <= 0:
        raise ValueError(f"the step must be positive, not {step}")
    densified = with_columns(
        edges.where("size(the_geom) > 0"), points=lines.densify("the_geom", step)
    )
    return densified.selectExpr(
        "tlid", "points", "size(points) - size(the_geom) AS n_added"
    )


def orient(edges: DataFrame, extents: DataFrame) -> DataFrame:
    """Reverse the edges whose house numbers decrease on every numbered side."""
    descending_flags = aggregate_by(extents, ["tlid"], falling="bool_and(flipped)")
    return edges.join(descending_flags, "tlid", "left").selectExpr(
        "tlid",
        "coalesce(falling, false) AS reversed",
        "IF(falling, tnidt, tnidf) AS from_node",
        "IF(falling, tnidf, tnidt) AS to_node",
        "IF(falling, reverse(the_geom), the_geom) AS points",
    )


def build_street_multilines(streets: DataFrame) -> DataFrame:
    """Collect the lines of each county and street name into one multi-line, ordered by ``tlid``."""
    street_keys = ["statefp", "countyfp", "fullname"]
    multilines = aggregate_by(
        streets.where("fullname != ''"),
        street_keys,
        lines="sort_array(collect_list(struct(tlid, the_geom))).the_geom",
    )
    return multilines.selectExpr(
        *street_keys,
        "lines",
        "size(lines) AS n_lines",
        "aggregate(lines, 0L, (n, line) -> n + size(line)) AS n_points",
        lines.total(f"transform(lines, line -> {lines.length('line')})") + " AS length",
    )


def compute_county_boxes(edges: DataFrame, margin: float) -> DataFrame:
    """Compute the bounding box of each source county's edges, plus a ``padded`` box expanded by ``margin``."""
    county_keys = ["statefp", "countyfp"]
    edge_boxes = edges.selectExpr(
        *county_keys,
        "tlid",
        f"IF(size(the_geom) > 0, {lines.bounding_box('the_geom')}, NULL) AS box",
    )
    box_counts = aggregate_by(
        edge_boxes.distinct(), [*county_keys, "box"], n_edges="count(box)"
    )
    county_boxes = aggregate_by(
        box_counts,
        county_keys,
        n_boxes="sum(n_edges)",
        n_distinct_boxes="count(box)",
        box=planar.enclosing_box("box"),
    )
    padded_bounds = ", ".join(f"padded.{side}" for side in planar.BOX_SIDES)
    return with_columns(
        county_boxes, padded=planar.padded_box("box", margin)
    ).selectExpr(
        *county_keys,
        "n_boxes",
        "n_distinct_boxes",
        "box.*",
        f"IF(n_boxes > 0, array({padded_bounds}), NULL) AS padded",
    )
