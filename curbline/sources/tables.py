"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LINE_TYPE = "array<struct<x: double, y: double>>"
_FILE_SCHEMA = "file_name string, modified_at timestamp, content binary"

SCHEMAS = {
    "street_edges": f"""
        tlid bigint, statefp string, countyfp string, tfidl bigint, tfidr bigint, mtfcc string,
        fullname string, zipl string, zipr string, featcat string, hydroflg string, railflg string,
        roadflg string, tnidf bigint, tnidt bigint, the_geom {LINE_TYPE}""",
    "street_names": """
        tlid bigint, county string, fullname string, name string, predirabrv string, pretypabrv string,
        prequalabr string, sufdirabrv string, suftypabrv string, linearid string, mtfcc string,
        paflag string""",
    "street_ranges": """
        tlid bigint, county string, fromhn string, tohn string, side string, zip string, plus4 string,
        fromtyp string, totyp string, arid string, mtfcc string""",
    "places": """
        zip string, city string, state string, lat decimal(9,6), lon decimal(9,6), status string,
        fips_class string, fips_place string, fips_county string, priority string""",
    "lexicon": "kind string, term string, standard string",
    "addresses": """
        row_id bigint, file_name string, received_at timestamp, record_id bigint, site_code string,
        entered_at timestamp, address string, note string""",
    "known_locations": """
        location_id bigint, location_source_value string, latitude double, longitude double,
        state_abbr string, prenum string, house_number string, sufnum string, street string, city string,
        region_name string, postal_code string, plus4 string""",
    "run_outputs": """
        loc_id bigint, file_name string, true_lat double, true_lon double, lat double, lon double,
        rating int""",
    "landing_files": _FILE_SCHEMA,
    "layer_files": _FILE_SCHEMA,
    "run_files": _FILE_SCHEMA,
    "area_shapes": f"shape_id bigint, kind string, name string, county string, rings array<{LINE_TYPE}>",
    "route_vertices": "route_id bigint, piece int, seq int, x double, y double, z double, m double",
    "vertex_edits": """
        edit_id bigint, route_id bigint, piece int, op string, vertex_no int, x double, y double,
        z double, m double, edited_at timestamp""",
}


def get_declared_types(table: str) -> dict[str, str]:
    """Return a mapping from column name to SQL type for an input table."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[table])
    }


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``data_dir/TABLE.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_checked_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like :func:`read_table`, but fail fast if a declared column is missing or has a different type."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    expected_types = get_declared_types(table)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {sql_type} but is {actual_types.get(column, 'missing')}"
        for column, sql_type in expected_types.items()
        if actual_types.get(column) != sql_type
    ]
    if mismatches:
        raise ValueError(
            f"{table} does not have its declared schema: {'; '.join(mismatches)}"
        )
    return df.select(*expected_types)
