"""Interpolate the location of a house number along its street."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from curbline.functions import lines, planar
from curbline.functions.expressions import double, let, struct
from curbline.operators.frames import with_columns, with_columns_no_pushdown

COORDINATE_DECIMALS = 6

# The midpoint of a symmetric street falls exactly on a vertex. This relative tolerance assigns it to
# the segment that ends there, regardless of the order in which the lengths were summed.
_SUMMATION_TOLERANCE = 1e-15


@dataclass(frozen=True)
class Placement:
    """Settings for positioning houses relative to the street centerline.

    side_offset: distance in degrees from the line to the house; the default is about eight meters.
    shorten_longitude: scale the east-west step within a segment by the cosine of the latitude. This
    shifts houses toward the start of their segment, and follows the convention of established geocodes.
    Disable it to place houses exactly beside the line.
    """

    side_offset: float = 0.000075
    shorten_longitude: bool = True


def interpolate_house_locations(
    houses: DataFrame, number: str, placement: Placement = Placement()
) -> DataFrame:
    """Add ``fraction``, ``lon`` and ``lat`` to rows that have a house number and a street side with a number range.

    ``fraction`` is the number's relative position within that range. A house at either end is placed
    on the end vertex; all others are offset to their side of the street.
    """
    first = "coalesce(first_number, 0)"
    last = "coalesce(last_number, 0)"
    low = f"least({first}, {last})"
    high = f"greatest({first}, {last})"
    fraction_expr = f"""CASE WHEN {number} <= {low} THEN 0D WHEN {number} >= {high} THEN 1D
        ELSE ({number} - {low}) / ({high} - {low}) END"""
    point_expr = f"""CASE WHEN fraction = 0 THEN line[0] WHEN fraction = 1 OR target = 0 THEN element_at(line, -1)
        ELSE {_offset_from_segment("line[stop.segment]", "line[stop.segment + 1]", placement)} END"""
    location_expr = let(
        point_expr,
        drawn=lines.unpack_line("packed"),
        line="IF(flipped, reverse(drawn), drawn)",
        lengths=lines.map_segments("line", planar.scaled_distance),
        target=f"fraction * {lines.total('lengths')}",
        stop=lines.locate_segment_at_distance(
            "lengths", f"target * {double(1 - _SUMMATION_TOLERANCE)}"
        ),
    )
    with_points = with_columns_no_pushdown(
        with_columns(houses, fraction=fraction_expr), point=location_expr
    )
    return with_columns(
        with_points,
        lon=f"round(point.x, {COORDINATE_DECIMALS})",
        lat=f"round(point.y, {COORDINATE_DECIMALS})",
    ).drop("point")


def _offset_from_segment(start: str, end: str, placement: Placement) -> str:
    scale = planar.longitude_scale(start, end) if placement.shorten_longitude else "1"
    dx = f"(({end}.x - {start}.x) * {scale})"
    dy = f"({end}.y - {start}.y)"
    segment_fraction = "(target - stop.walked) / lengths[stop.segment]"
    offset_factor = f"IF((side = 'R') != flipped, 1, -1) * {double(placement.side_offset)} / {planar.norm(dx, dy)}"
    return struct(
        x=f"{start}.x + {segment_fraction} * {dx} + {offset_factor} * {dy}",
        y=f"{start}.y + {segment_fraction} * {dy} - {offset_factor} * {dx}",
    )
