"""Queries that measure and transform edges, routes and polygons. Lengths are in degrees."""

from pyspark.sql import DataFrame, SparkSession

from curbline.gazetteer.staging import deduplicate_edges, filter_streets_with_geometry
from curbline.geometry import duplicates, edges, edits, points, polygons, routes
from curbline.operators.scratch import resolve_output_folder
from curbline.plans.gazetteer import side_extents
from curbline.sources.store import TableStore
from curbline.sources.tables import read_table

MIDDLE_HALF_FRACTIONS = (0.25, 0.75)
DENSIFY_STEP = 0.0005
HEIGHT_RANGE = (100, 150)
MARKER_INTERVAL = 250
SEARCH_MARGIN = 0.001
DENSITY_GEOHASH_PRECISION = 7


def street_multilines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the edges of each named street in a county into one multilinestring."""
    return edges.build_street_multilines(
        filter_streets_with_geometry(read_table(spark, data_dir, "street_edges"))
    )


def line_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the middle half of each edge."""
    return edges.extract_line_substrings(
        _read_distinct_edges(spark, data_dir), *MIDDLE_HALF_FRACTIONS
    )


def densify_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add vertices to each edge so that no segment is longer than ``DENSIFY_STEP``."""
    return edges.densify(_read_distinct_edges(spark, data_dir), DENSIFY_STEP)


def segment_azimuths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the azimuth (compass bearing) of each edge segment."""
    return edges.compute_segment_azimuths(_read_distinct_edges(spark, data_dir))


def orient_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges, reversing those digitised in the direction of descending house numbers."""
    return edges.orient(
        _read_distinct_edges(spark, data_dir), side_extents(spark, data_dir)
    )


def county_bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box of each county's edges, plus a padded box for searches."""
    return edges.compute_county_boxes(
        read_table(spark, data_dir, "street_edges"), SEARCH_MARGIN
    )


def route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble vertex rows into ordered lines, and report each line's size and whether it is closed."""
    return routes.add_line_stats(
        routes.build_route_lines(_read_route_vertices(spark, data_dir))
    )


def apply_vertex_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the route lines, merge the vertex edit log into them and return the updated lines."""
    store = TableStore(spark, resolve_output_folder(spark, "routes"))
    store.replace(
        edits.LINE_TABLE,
        routes.build_route_lines(_read_route_vertices(spark, data_dir)),
    )
    return edits.merge_edits(store, read_table(spark, data_dir, "vertex_edits"))


def route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2D and 3D length of each route."""
    return routes.route_lengths(_read_route_vertices(spark, data_dir))


def clip_routes_by_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the routes to the sections that lie within ``HEIGHT_RANGE``."""
    return routes.clip_to_range(
        _read_route_vertices(spark, data_dir), "z", *HEIGHT_RANGE
    )


def locate_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a marker at each point where a route's measure (M value) is a multiple of ``MARKER_INTERVAL``."""
    return routes.locate_by_measure(
        _read_route_vertices(spark, data_dir), MARKER_INTERVAL
    )


def longitude_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert route longitudes between the -180 to 180 and 0 to 360 conventions."""
    return routes.shift_longitudes(_read_route_vertices(spark, data_dir))


def ring_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input ring's orientation and whether it is a valid polygon boundary."""
    return polygons.validate_rings(_read_area_shapes(spark, data_dir))


def polygon_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the valid rings of each shape into polygons, each consisting of a shell and its holes."""
    return polygons.explode_polygon_rings(_read_area_shapes(spark, data_dir)).select(
        "shape_id", "ring_no", "polygon_no", "role", "orphan"
    )


def polygon_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area and perimeter of each shape."""
    return polygons.measure_shapes(_read_area_shapes(spark, data_dir))


def force_ring_orientation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orient shells clockwise and holes counter-clockwise."""
    return polygons.force_orientation(
        polygons.explode_polygon_rings(_read_area_shapes(spark, data_dir))
    )


def shape_geohashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a geohash for each shape, at a precision based on the shape's size."""
    return polygons.compute_shape_geohashes(_read_area_shapes(spark, data_dir))


def duplicate_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each route and shape to the canonical record among those with identical geometry."""
    digests = duplicates.compute_route_digests(_read_route_vertices(spark, data_dir))
    return duplicates.find_duplicates(
        digests.union(
            duplicates.compute_shape_digests(_read_area_shapes(spark, data_dir))
        )
    )


def point_geohash_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the known locations by geohash cell, for density maps."""
    return points.compute_geohash_density(
        read_table(spark, data_dir, "known_locations"), DENSITY_GEOHASH_PRECISION
    )


def _read_distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_edges(read_table(spark, data_dir, "street_edges"))


def _read_route_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_vertices")


def _read_area_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_shapes")
