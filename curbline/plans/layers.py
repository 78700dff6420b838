"""Queries that load a directory tree of input shapefiles."""

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.lines import remove_repeated_vertices
from curbline.geometry import polygons, routes
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.scratch import resolve_output_folder
from curbline.sources import layers
from curbline.sources.layers import RECORD_KEY
from curbline.sources.tables import read_table

_IDENTITY_COLUMN_TYPES = {"feat_id": "bigint", "name": "string"}


def layer_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load shapefiles of all types, and report on each file set and the rows stored under each loader option."""
    store = layers.load_table(
        read_table(spark, data_dir, "layer_files"),
        resolve_output_folder(spark, "layers"),
        "layers",
    )
    return store.read("layers_report").drop("problem", "n_misfits", "loaded")


def polygon_shapefile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the polygon and point shapefiles, and return all stored points and rings, classifying rings as shells or holes."""
    store = layers.load_polygons(
        read_table(spark, data_dir, "layer_files"),
        resolve_output_folder(spark, "polygons"),
    )

    def explode_parts(table: str, *extra_exprs: str) -> DataFrame:
        records = _with_identity_columns(store.read(table))
        exploded = records.selectExpr(
            *extra_exprs,
            *RECORD_KEY,
            *_IDENTITY_COLUMN_TYPES,
            "posexplode_outer(parts) AS (i, points)",
        )
        return with_columns(exploded, ring_no="coalesce(i + 1, 0)")

    ring_roles = polygons.explode_polygon_rings(
        store.read("polygons").select("shape_id", "rings")
    ).drop("points")
    rings = explode_parts("polygons", "shape_id").join(
        ring_roles, ["shape_id", "ring_no"], "left"
    )
    return rings.unionByName(
        explode_parts("points", "'point' AS role"), allowMissingColumns=True
    ).selectExpr(
        *RECORD_KEY,
        "ring_no AS part_no",
        *_IDENTITY_COLUMN_TYPES,
        "IF(points IS NULL, 'empty', coalesce(role, 'invalid')) AS role",
        "polygon_no",
        f"{remove_repeated_vertices('points')} AS points",
    )


def route_shapefile_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the line shapefiles as routes with Z and M values, and return each route's parts and lengths."""
    store = layers.load_routes(
        read_table(spark, data_dir, "layer_files"),
        resolve_output_folder(spark, "routes"),
    )
    vertices = store.read("route_vertices")
    sorted_pieces_expr = "sort_array(collect_list(struct(piece, points))).points"
    return (
        _with_identity_columns(store.read("routes"))
        .select("route_id", *RECORD_KEY, *_IDENTITY_COLUMN_TYPES)
        .join(
            aggregate_by(
                routes.build_route_lines(vertices),
                ["route_id"],
                pieces=sorted_pieces_expr,
            ),
            "route_id",
            "left",
        )
        .join(routes.route_lengths(vertices), "route_id", "left")
        .fillna(0, ["n_segments", "length_2d", "length_3d"])
        .drop("route_id")
    )


def polygon_perimeters_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2D and 3D perimeter of each input polygon and each closed survey route."""
    store = layers.load_polygons(
        read_table(spark, data_dir, "layer_files"),
        resolve_output_folder(spark, "polygons"),
    )
    loaded_polygons = store.read("polygons").selectExpr(
        "set_path", "bigint(record_no) AS item_id", "parts"
    )
    route_perimeters = routes.compute_ring_perimeters(
        read_table(spark, data_dir, "route_vertices")
    )
    return polygons.compute_perimeters(loaded_polygons).unionByName(
        route_perimeters.withColumnRenamed("route_id", "item_id"),
        allowMissingColumns=True,
    )


def _with_identity_columns(records: DataFrame) -> DataFrame:
    """Add the source-provided ID and name as typed columns, using null if no file set has the attribute."""
    source_exprs = {
        name: name if name in records.columns else "NULL"
        for name in _IDENTITY_COLUMN_TYPES
    }
    cast_exprs = {
        name: f"try_cast({source_exprs[name]} AS {data_type})"
        for name, data_type in _IDENTITY_COLUMN_TYPES.items()
    }
    return with_columns(records, **cast_exprs)
