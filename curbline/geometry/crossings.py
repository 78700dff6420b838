"""Classify route-street intersections using exact arithmetic on integer microdegree coordinates."""

from pyspark.sql import DataFrame

from curbline.functions import planar
from curbline.functions.expressions import double, struct
from curbline.functions.lines import MICRODEGREES_PER_DEGREE
from curbline.geometry.edges import explode_edge_segments
from curbline.geometry.routes import LINE_KEY, build_route_segments
from curbline.operators.frames import (
    aggregate_by,
    with_columns,
    with_columns_no_pushdown,
)
from curbline.operators.grid import box_join
from curbline.operators.scratch import materialize

_PAIR_KEY = [*LINE_KEY, "tlid"]


def classify_segment_relations(vertices: DataFrame, streets: DataFrame) -> DataFrame:
    """Return the ``relation`` of every intersecting pair of route segment and street segment.

    Values are 'colinear', 'touch_left' or 'touch_right' (one endpoint of the route segment is on the street and
    the other is on that side), and 'cross_left' or 'cross_right' (the route segment ends on that side).
    """
    segments = (
        build_route_segments(vertices)
        .where("b IS NOT NULL")
        .selectExpr(*LINE_KEY, "segment_no AS route_segment", "a", "b")
    )
    route_segments = _snap_to_microdegrees(
        materialize(segments, "segments")
    ).withColumnsRenamed({"a": "p", "b": "q"})
    street_segments = _snap_to_microdegrees(
        explode_edge_segments(streets).withColumnRenamed("segment_no", "street_segment")
    )
    candidate_pairs = with_columns_no_pushdown(
        box_join(street_segments, route_segments),
        p_side=planar.side_of("p", "a", "b"),
        q_side=planar.side_of("q", "a", "b"),
    )
    intersects = f"p_side * q_side <= 0 AND {planar.side_of('a', 'p', 'q')} * {planar.side_of('b', 'p', 'q')} <= 0"
    relation = """CASE
        WHEN p_side = 0 AND q_side = 0 THEN 'colinear'
        WHEN p_side = 0 OR q_side = 0 THEN IF(p_side + q_side > 0, 'touch_left', 'touch_right')
        ELSE IF(q_side > 0, 'cross_left', 'cross_right') END"""
    return candidate_pairs.where(intersects).selectExpr(
        *LINE_KEY, "route_segment", "tlid", "street_segment", f"{relation} AS relation"
    )


def _snap_to_microdegrees(segments: DataFrame) -> DataFrame:
    """Round segment endpoints to integer microdegrees and add a bounding ``box`` in degrees."""
    scale = double(MICRODEGREES_PER_DEGREE)

    def to_microdegrees(value: str) -> str:
        return f"bigint({value} * {scale} + signum({value}) / 2)"

    snapped = with_columns(
        segments,
        **{
            end: struct(x=to_microdegrees(f"{end}.x"), y=to_microdegrees(f"{end}.y"))
            for end in "ab"
        },
    )
    endpoints_in_degrees = (
        struct(x=f"{end}.x / {scale}", y=f"{end}.y / {scale}") for end in "ab"
    )
    return with_columns(snapped, box=planar.segment_box(*endpoints_in_degrees))


def count_crossings_by_direction(relations: DataFrame) -> DataFrame:
    """Count the leftward and rightward crossings for each intersecting line and street.

    Touching the street from one side, optionally following it, and leaving on the other side also counts as
    a crossing. ``direction`` is -1 or 1 for a single crossing to the left or right, -2 or 2 for multiple
    crossings that end on that side, -3 or 3 for multiple that start in that direction and return, and otherwise 0.
    """
    contacts = aggregate_by(
        relations.repartition(*_PAIR_KEY),
        [*_PAIR_KEY, "route_segment"],
        first="min_by(relation, street_segment)",
        decisive="min_by(relation, IF(relation = 'colinear', NULL, street_segment))",
    )
    sorted_contacts = aggregate_by(
        contacts,
        _PAIR_KEY,
        contacts="sort_array(collect_list(struct(route_segment, first, decisive)))",
    )

    def update_accumulator(
        left: str = "0", right: str = "0", touch: str = "string(NULL)"
    ) -> str:
        return struct(
            n_left=f"so_far.n_left + {left}",
            n_right=f"so_far.n_right + {right}",
            touch=touch,
            at="contact.route_segment",
        )

    pending_touch = "IF(so_far.at = contact.route_segment - 1, so_far.touch, NULL)"
    left_increment = "int(endswith(contact.decisive, 'left'))"
    counts_expr = f"""aggregate(
        contacts,
        {struct(n_left="0", n_right="0", touch="string(NULL)", at="0")},
        (so_far, contact) -> CASE
            WHEN contact.decisive IS NULL OR (contact.first = 'colinear' AND {pending_touch} IS NOT NULL)
                THEN {update_accumulator(touch=pending_touch)}
            WHEN startswith(contact.decisive, 'cross') OR contact.decisive != {pending_touch}
                THEN {update_accumulator(left=left_increment, right=f"1 - {left_increment}")}
            ELSE {update_accumulator(touch="contact.decisive")} END)"""
    crossing_counts = with_columns_no_pushdown(
        sorted_contacts, counts=counts_expr
    ).selectExpr(
        *_PAIR_KEY, "counts.n_left", "counts.n_right", "contacts[0].first AS opening"
    )
    direction = """CASE
        WHEN n_left + n_right <= 1 THEN n_right - n_left
        WHEN abs(n_right - n_left) = 1 THEN 2 * (n_right - n_left)
        WHEN n_left = n_right AND opening IN ('cross_left', 'touch_right') THEN -3
        WHEN n_left = n_right AND opening IN ('cross_right', 'touch_left') THEN 3
        ELSE 0 END"""
    return crossing_counts.selectExpr(
        *_PAIR_KEY, "n_left", "n_right", f"{direction} AS direction"
    )
