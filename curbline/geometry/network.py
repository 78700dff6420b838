"""Graph operations on the street network, whose nodes are the edge endpoints ``tnidf`` and ``tnidt``."""

from pyspark.sql import DataFrame

from curbline.functions import lines, planar
from curbline.functions.geohash import z_order
from curbline.operators.components import connected_components
from curbline.operators.frames import aggregate_by
from curbline.operators.lookups import left_join_lookup
from curbline.operators.scratch import materialize
from curbline.operators.shortest_paths import distances_from_sources

# MTFCC feature class codes for primary and secondary roads.
MAJOR_ROAD_CLASSES = ["S1100", "S1200"]


def find_street_components(streets: DataFrame) -> DataFrame:
    """Return each street's connected ``component``, identified by its lowest ``tlid``, with edge and node counts."""
    streets = materialize(
        streets.selectExpr("tlid", "tnidf AS a", "tnidt AS b"), "streets"
    )
    nodes = connected_components(streets).toDF("a", "piece")
    edges = streets.join(nodes, "a").select("piece", "tlid")
    members = materialize(
        edges.unionByName(nodes.select("piece"), allowMissingColumns=True), "members"
    )
    component_stats = aggregate_by(
        members,
        ["piece"],
        component="min(tlid)",
        component_edges="count(tlid)",
        component_nodes="count_if(tlid IS NULL)",
    )
    return left_join_lookup(
        members.where("tlid IS NOT NULL"),
        materialize(component_stats, "pieces"),
        "piece",
    ).drop("piece")


def compute_distances_to_major_roads(streets: DataFrame) -> DataFrame:
    """Compute the shortest-path ``distance`` from each ``node_id`` to a major road, in degrees of latitude."""
    edges = streets.selectExpr(
        "tnidf AS a",
        "tnidt AS b",
        f"{lines.length('the_geom', planar.scaled_distance)} AS length",
        f"{z_order('the_geom[0].x', 'the_geom[0].y')} AS locality",
    )
    major_road_nodes = streets.where(streets.mtfcc.isin(MAJOR_ROAD_CLASSES)).selectExpr(
        "explode(array(tnidf, tnidt)) AS node"
    )
    return distances_from_sources(edges, major_road_nodes).withColumnRenamed(
        "node", "node_id"
    )
