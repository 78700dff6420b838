"""Data quality reports on a gazetteer and its source data."""

from pyspark.sql import DataFrame

from curbline.gazetteer.model import Gazetteer
from curbline.operators.frames import aggregate_by, with_columns


def audit_links(gazetteer: Gazetteer) -> DataFrame:
    """Return each feature-edge link with ``has_edge``, ``n_vertices`` and ``n_ranges``."""
    edges = gazetteer.edge.selectExpr(
        "tlid", "true AS has_edge", "int(array_size(packed) / 2) AS n_vertices"
    )
    range_counts = aggregate_by(gazetteer.range, ["tlid"], n_ranges="count(*)")
    links = (
        gazetteer.feature_edge.select("fid", "tlid")
        .join(edges, "tlid", "left")
        .join(range_counts, "tlid", "left")
    )
    return links.fillna({"has_edge": False, "n_ranges": 0})


def audit_features(gazetteer: Gazetteer) -> DataFrame:
    """Return each feature with its ``tlids``, the number of them in the edge table, and their range count."""
    link_stats = aggregate_by(
        audit_links(gazetteer),
        ["fid"],
        tlids="sort_array(collect_list(tlid))",
        n_edges="count_if(has_edge)",
        n_ranges="sum(n_ranges)",
    )
    feature_stats = gazetteer.feature.join(link_stats, "fid", "left").fillna(
        0, ["n_edges", "n_ranges"]
    )
    return with_columns(feature_stats, tlids="coalesce(tlids, array())")


def audit_ranges(ranges: DataFrame, edge: DataFrame) -> DataFrame:
    """Count per ``county`` the distinct converted ranges with issues that could cause incorrect geocodes."""
    is_complete = "fromhn IS NOT NULL AND tohn IS NOT NULL"
    distinct_ranges = with_columns(
        ranges.distinct(), low=f"IF({is_complete}, least(fromhn, tohn), NULL)"
    )
    # Pre-aggregate by lower bound to keep the window sort small, even for an edge with a huge number of ranges.
    stats_by_lower_bound = aggregate_by(
        distinct_ranges,
        ["tlid", "county", "side", "prenum", "low"],
        n="count(*)",
        n_mixed_parity="count_if(fromhn % 2 != tohn % 2)",
        n_single="count_if(fromhn = tohn)",
        high=f"max(greatest(fromhn, tohn)) FILTER (WHERE {is_complete})",
    ).join(edge.selectExpr("tlid", "size(packed) > 0 AS has_line"), "tlid", "left")
    # A range overlaps if it shares its lower bound, an earlier range extends into it, or it extends into the next.
    window_spec = "PARTITION BY tlid, county, side, prenum ORDER BY low"
    is_overlapping = f"""n > 1 AND low IS NOT NULL
        OR max(high) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= low
        OR lead(low) OVER ({window_spec}) <= high"""
    return aggregate_by(
        with_columns(stats_by_lower_bound, overlapping=is_overlapping),
        ["county"],
        n_ranges="sum(n)",
        n_incomplete="sum(IF(low IS NULL, n, 0))",
        n_mixed_parity="sum(n_mixed_parity)",
        n_single="sum(n_single)",
        n_overlapping="sum(IF(overlapping, n, 0))",
        n_without_edge="sum(IF(has_line, 0, n))",
    )
