"""Denormalized lookup tables, precomputed from the gazetteer for geocoding.

The street lookups are derived from *linked streets*: rows with a feature, the ``area_no`` of its ZIP and one of its
``tlid`` values. Each postal area's rows are independent of the streets in other areas. ``fid`` is a 64-bit hash of the
feature, which deduplicates identical features across counties and only needs to be unique within its area.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from curbline.functions import lines
from curbline.gazetteer import range_index
from curbline.gazetteer.areas import area_number
from curbline.gazetteer.conversion import FEATURE_KEY
from curbline.operators.frames import (
    first_per_key,
    window_clause,
    aggregate_by,
    with_columns,
    with_columns_no_pushdown,
)


class StreetData(NamedTuple):
    """A set of linked streets, with geometries and ranges covering at least the edges they reference."""

    links: DataFrame
    edge: DataFrame
    ranges: DataFrame


class LookupSpec(NamedTuple):
    """The function that builds a lookup table, and the table's key columns within an area."""

    derive: Callable[[StreetData], DataFrame]
    keys: list[str]


def place_lookup(keyed_places: DataFrame) -> DataFrame:
    """Build the place lookup with its phonetic key; ``is_primary`` flags the top-priority names in each ZIP."""
    places = keyed_places.select(
        "zip", "city", "state", "fips_county", "priority", "lat", "lon", "city_phone"
    )
    return with_columns(
        places, is_primary=f"priority = min(priority) {window_clause(['zip'])}"
    )


def feature_hash(scope: Sequence[str] = ()) -> str:
    """Return a SQL expression for the hash used as a feature's ``fid`` in the lookups."""
    return f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in (*scope, *FEATURE_KEY))})"


def filter_searchable_features(
    features: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Drop features without a ZIP, which no address can match, and add ``fid`` and ``area_no``."""
    return with_columns(
        features.where("zip != ''"), fid=feature_hash(scope), area_no=area_number("zip")
    )


def side_extents(ranges: DataFrame) -> DataFrame:
    """Return the overall house number range on each side of an edge; ``flipped`` marks descending numbers."""
    is_flipped = "coalesce(min(fromhn) > min(tohn), false)"
    return aggregate_by(
        ranges,
        ["tlid", "side"],
        flipped=is_flipped,
        first_number=f"IF({is_flipped}, min(tohn), min(fromhn))",
        last_number=f"IF({is_flipped}, max(fromhn), max(tohn))",
    )


def build_numbered_sides(ranges: DataFrame, edge: DataFrame) -> DataFrame:
    """Join side extents to their edge's ``packed`` geometry, dropping edges that have none."""
    return side_extents(ranges).join(
        edge.where("size(packed) > 0").select("tlid", "packed"), "tlid"
    )


def find_corner_endpoints(links: DataFrame, edge: DataFrame) -> DataFrame:
    """Return each primary street name at every edge endpoint it shares with another in the same ZIP.

    ``links`` needs ``fid``, ``zip``, ``paflag`` and ``tlid``. Other columns must be feature attributes and are preserved.
    """
    edges_with_endpoints = with_columns_no_pushdown(
        edge, outer="concat(slice(packed, 1, 2), slice(packed, -2, 2))"
    )
    edge_endpoints = edges_with_endpoints.selectExpr(
        "tlid", f"inline({lines.unpack_line('outer')}) AS (lon, lat)"
    )
    endpoints = (
        links.where("paflag = 'P'").join(edge_endpoints, "tlid").drop("tlid", "paflag")
    )
    point_key = ["zip", "lon", "lat"]
    shared_endpoints = with_columns(
        endpoints,
        is_shared=f"min(fid) {window_clause(point_key)} < max(fid) {window_clause(point_key)}",
    ).where("is_shared")
    columns = [
        *point_key,
        *(column for column in endpoints.columns if column not in point_key),
    ]
    return first_per_key(
        shared_endpoints.dropna(subset=point_key).select(columns), columns, ["fid"]
    )


def _build_side_lookup(data: StreetData) -> DataFrame:
    edge_areas = data.links.select("area_no", "tlid").repartition("tlid").distinct()
    return edge_areas.join(
        build_numbered_sides(data.ranges.repartition("tlid"), data.edge), "tlid"
    )


def _build_corner_lookup(data: StreetData) -> DataFrame:
    return find_corner_endpoints(
        data.links.select("area_no", "fid", "zip", "paflag", "tlid"), data.edge
    ).drop("zip")


# Lookup tables used after an address has been matched to streets in ``street_lookup``.
EDGE_LOOKUPS = {
    "list_lookup": LookupSpec(
        lambda data: range_index.build_feature_lists(data.links, data.ranges), ["fid"]
    ),
    "range_lookup": LookupSpec(
        lambda data: range_index.build_range_index(data.links, data.ranges),
        ["list_no", "block"],
    ),
    "side_lookup": LookupSpec(_build_side_lookup, ["tlid"]),
    "corner_lookup": LookupSpec(_build_corner_lookup, ["fid"]),
}
STREET_LOOKUPS = ("street_lookup", *EDGE_LOOKUPS)
