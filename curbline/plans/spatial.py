"""Spatial queries over locations, streets, routes and shapes. Distances are in degrees."""

from pyspark.sql import DataFrame, SparkSession

from curbline.gazetteer.conversion import parse_house_ranges
from curbline.gazetteer.staging import (
    IS_STREET,
    deduplicate_edges,
    filter_streets_with_geometry,
)
from curbline.geometry import containment, crossings, network, proximity, snapping
from curbline.geometry.outlines import Outlines
from curbline.geometry.points import LOCATION_COLUMNS, build_location_points
from curbline.sources.tables import read_table

PLACE_RADIUS = 0.01
WATER_SEARCH_RADIUS = 0.005
SHAPE_SEARCH_RADIUS = 0.0005
CONTACT_TOLERANCE = 0.0002
SHAPE_KINDS = ("block", "district", "water")


def points_in_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blocks, districts and water bodies that contain each known location."""
    outlines = _read_outlines(spark, data_dir)
    return outlines.for_each_shape(
        containment.join_points_to_outlines(
            _read_location_points(spark, data_dir), outlines
        )
    ).drop("point")


def points_near_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each known location to all place centers within the search radius."""
    places = read_table(spark, data_dir, "places")
    return proximity.points_near_places(
        _read_location_points(spark, data_dir), places, PLACE_RADIUS
    ).drop("point")


def nearest_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each known location to its nearest street."""
    snapped = snapping.snap_to_streets(
        _read_location_points(spark, data_dir), _streets(spark, data_dir)
    )
    return snapped.select(
        *LOCATION_COLUMNS,
        "tlid",
        "segment_no",
        "distance",
        "snap_x",
        "snap_y",
        "fraction"
    )


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode each known location to a street, side, house number and ZIP."""
    snapped = snapping.snap_to_streets(
        _read_location_points(spark, data_dir), _streets(spark, data_dir)
    )
    names, ranges = (
        read_table(spark, data_dir, table)
        for table in ("street_names", "street_ranges")
    )
    return snapping.reverse_geocode(snapped, names, parse_house_ranges(ranges)).select(
        *LOCATION_COLUMNS, "tlid", "side", "street", "number", "zip"
    )


def routes_near_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes and streets that cross or come within the tolerance of each other."""
    vertices = read_table(spark, data_dir, "route_vertices")
    return proximity.find_routes_near_streets(
        vertices, _streets(spark, data_dir), CONTACT_TOLERANCE
    )


def route_nearest_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's nearest block, district and water body and their distances, with no radius limit."""
    vertices = read_table(spark, data_dir, "route_vertices")
    outlines = _read_outlines(spark, data_dir, *SHAPE_KINDS)
    return proximity.find_shapes_nearest_to_routes(vertices, outlines, SHAPE_KINDS)


def point_shape_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest water body within the search radius of each known location."""
    nearest = proximity.find_nearest_shapes(
        _read_location_points(spark, data_dir),
        _read_outlines(spark, data_dir, "water"),
        WATER_SEARCH_RADIUS,
    )
    return nearest.select(*LOCATION_COLUMNS, "shape_id", "distance")


def street_shape_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the water bodies and districts that intersect each street or lie within the search radius of it."""
    outlines = _read_outlines(spark, data_dir, "water", "district")
    return proximity.find_streets_near_shapes(
        _streets(spark, data_dir), outlines, SHAPE_SEARCH_RADIUS
    )


def shape_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of shapes that touch, overlap or lie within the tolerance of each other."""
    return proximity.shape_neighbours(
        _read_outlines(spark, data_dir), CONTACT_TOLERANCE
    )


def segment_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each intersection of a route segment and a street segment as a crossing, touch or collinear overlap."""
    return crossings.classify_segment_relations(
        read_table(spark, data_dir, "route_vertices"), _streets(spark, data_dir)
    )


def line_crossing_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crossings by direction for each route line and each street it intersects."""
    return crossings.count_crossings_by_direction(segment_relations(spark, data_dir))


def street_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the street network to identify disconnected streets."""
    return network.find_street_components(
        deduplicate_edges(read_table(spark, data_dir, "street_edges")).where(IS_STREET)
    )


def distance_to_major_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network distance from each street node to the nearest major road."""
    return network.compute_distances_to_major_roads(_streets(spark, data_dir))


def _read_location_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_location_points(read_table(spark, data_dir, "known_locations"))


def _streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_streets_with_geometry(read_table(spark, data_dir, "street_edges"))


def _read_outlines(spark: SparkSession, data_dir: str, *kinds: str) -> Outlines:
    shapes = read_table(spark, data_dir, "area_shapes")
    return Outlines(shapes.where(shapes.kind.isin(*kinds)) if kinds else shapes)
