"""Snap points to their nearest street and reverse geocode the snapped locations."""

from pyspark.sql import DataFrame

from curbline.functions import lines, planar
from curbline.gazetteer.lookups import side_extents
from curbline.geometry.edges import explode_edge_segments
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.lookups import look_up
from curbline.operators.nearest import join_nearest_segments
from curbline.operators.scratch import materialize, materialize_concurrently


def snap_to_streets(points: DataFrame, streets: DataFrame) -> DataFrame:
    """Join each row's ``point`` to its nearest street, with no distance limit.

    Adds ``tlid``, ``segment_no``, ``distance``, the closest point (``snap_x``, ``snap_y``), its position
    as a ``fraction`` of the line's length, and the ``side`` of the street that the input point is on.
    """
    points, streets = materialize_concurrently(
        points=points, streets=streets.select("tlid", "the_geom")
    )
    nearest = join_nearest_segments(
        points, explode_edge_segments(streets), tie_order=["tlid", "segment_no"]
    )
    projected = with_columns(
        look_up(nearest, streets, ["tlid"]),
        share=planar.closest_point_fraction("point", "a", "b"),
        lengths=lines.map_segments("the_geom", planar.distance),
    )
    distance_along_line = f"{lines.total('slice(lengths, 1, segment_no - 1)')} + share * lengths[segment_no - 1]"
    snapped = projected.selectExpr(
        "point",
        "tlid",
        "segment_no",
        f"{planar.zero_if_negligible('distance')} AS distance",
        *(
            f"{planar.interpolate_ordinate('a', 'b', 'share', axis)} AS snap_{axis}"
            for axis in "xy"
        ),
        f"coalesce(try_divide({distance_along_line}, {lines.total('lengths')}), 0D) AS fraction",
        f"IF({planar.side_of('point', 'a', 'b')} < 0, 'R', 'L') AS side",
    )
    return look_up(points, materialize(snapped, "snapped"), ["point"])


def reverse_geocode(
    snapped: DataFrame, names: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Add the ``street``, house ``number`` and ``zip`` to snapped points, each null if unknown.

    ``names`` holds the staged street names and ``ranges`` the converted house number ranges.
    """
    primary_names = aggregate_by(
        names.where("paflag = 'P'"), ["tlid"], street="min(fullname)"
    )
    zips = aggregate_by(ranges, ["tlid", "side"], zip="min(nullif(zip, ''))")
    primary_names, sides = materialize_concurrently(
        names=primary_names, sides=side_extents(ranges).join(zips, ["tlid", "side"])
    )
    number_offset = "IF(flipped, 1 - fraction, fraction) * (last_number - first_number)"
    enriched = look_up(
        look_up(snapped, primary_names, ["tlid"], "left"),
        sides,
        ["tlid", "side"],
        "left",
    )
    return enriched.selectExpr(
        *snapped.columns,
        "street",
        f"first_number + bigint(rint({number_offset})) AS number",
        "zip",
    )
