"""Transformations from staged street data to gazetteer rows.

``scope`` lists additional join and grouping keys: ``["county"]`` converts each county
independently, and the default converts all counties together.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbline.functions import lines
from curbline.functions.phonetic import phonetic_key
from curbline.functions.text import nondigit_prefix, trailing_number
from curbline.gazetteer.staging import IS_STREET, StagedStreets
from curbline.operators.frames import first_per_key, with_columns
from curbline.operators.sizing import repartition_if_small

FEATURE_KEY = ["street_phone", "zip", "street", "paflag"]
RANGE_COLUMNS = ["tlid", "side", "fromhn", "tohn", "prenum", "zip"]


def add_city_phonetic_key(places: DataFrame) -> DataFrame:
    """Add ``city_phone``, the phonetic key of each place's city."""
    # A non-nullable join key avoids the inferred null check, which would evaluate the expression a second time.
    return with_columns(
        repartition_if_small(places, "zip"),
        city_phone=f"coalesce({phonetic_key('city')}, '')",
    )


def get_edge_zips(
    edges: DataFrame, ranges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ZIPs of each edge, from its ranges and, for streets, its left and right sides."""
    return _union_edge_zips(edges, ranges, scope).distinct()


def _union_edge_zips(
    edges: DataFrame, ranges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    side_zips = edges.where(IS_STREET).selectExpr(
        *scope, "tlid", "explode(array(zipl, zipr)) AS zip"
    )
    return ranges.select(*scope, "tlid", "zip").union(side_zips.where("zip != ''"))


def link_features_to_edges(
    staged: StagedStreets, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join features to edges on street name, ``paflag`` and ZIP; unmatched features have a null ``tlid``.

    Features are the distinct street names in each ZIP, keyed by the phonetic key of the base name.
    """
    names = staged.names.selectExpr(
        *scope, "tlid", "fullname AS street", "name", "paflag"
    )
    names_with_zips = names.join(
        get_edge_zips(staged.edges, staged.ranges, scope), [*scope, "tlid"]
    )
    features = with_columns(
        names_with_zips.where("name != ''").drop("tlid").distinct(),
        street_phone=phonetic_key("name"),
    )
    links = features.join(
        names_with_zips.drop("name"), [*scope, "street", "paflag", "zip"], "left"
    )
    return links.select(*scope, *FEATURE_KEY, "tlid").distinct()


def build_feature_edges(
    links: DataFrame, feature: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Map the matched rows of :func:`link_features_to_edges` to ``(fid, tlid)`` pairs using the IDs in ``feature``."""
    return (
        links.where("tlid IS NOT NULL")
        .join(feature, [*scope, *FEATURE_KEY])
        .select(*scope, "fid", "tlid")
    )


def filter_named_edges(
    edges: DataFrame, ranges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Keep the staged edges that qualify for the gazetteer: those with a name and a ZIP."""
    tlids_with_zip = (
        _union_edge_zips(edges, ranges, scope).select(*scope, "tlid").distinct()
    )
    return edges.where("fullname != ''").join(
        tlids_with_zip, [*scope, "tlid"], "left_semi"
    )


def pack_edges(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Pack geometries as integer microdegrees and deduplicate by ``tlid``, keeping the first county and record."""
    order_columns = [
        column
        for column in ("county", "statefp", "countyfp", "record_no")
        if column in edges.columns
    ]
    packed_edges = edges.selectExpr(
        "tlid", *order_columns, f"{lines.pack_line('the_geom')} AS packed"
    )
    return first_per_key(packed_edges, ["tlid"], order_columns).select(
        *scope, "tlid", "packed"
    )


def parse_house_ranges(ranges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Split house numbers such as 'N101' into a prefix and numeric bounds. Duplicate rows are preserved."""
    return ranges.selectExpr(
        *scope,
        "tlid",
        "side",
        f"{trailing_number('fromhn')} AS fromhn",
        f"{trailing_number('tohn')} AS tohn",
        f"{nondigit_prefix('fromhn')} AS prenum",
        "zip",
    )
