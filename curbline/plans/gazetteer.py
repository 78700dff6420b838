"""Queries that load, build, maintain and audit the gazetteer."""

from pyspark.sql import DataFrame, SparkSession

from curbline.batch import updates
from curbline.functions.lines import unpack_line
from curbline.gazetteer import (
    audit,
    building,
    conversion,
    loading,
    lookups,
    maintenance,
    model,
    states,
)
from curbline.gazetteer.staging import StagedStreets
from curbline.geocoding.geocoder import Geocoder
from curbline.operators.concurrency import run_concurrently
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.scratch import resolve_output_folder
from curbline.plans.inputs import build_unpersisted_gazetteer, load_lexicon
from curbline.sources import file_sets
from curbline.sources.folders import has_extension
from curbline.sources.layers import load_table
from curbline.sources.store import TableStore
from curbline.sources.tables import read_checked_table, read_table

_FEATURE_COLUMNS = ["street", "street_phone", "paflag", "zip", "fid"]


def county_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the county landing files into a new gazetteer and return its feature-to-edge links."""
    files, places = (
        read_table(spark, data_dir, table) for table in ("landing_files", "places")
    )
    gazetteer = loading.import_counties(
        files, places, resolve_output_folder(spark, "gazetteer")
    )
    links = gazetteer.feature.join(audit.audit_links(gazetteer), "fid")
    return links.select("county", *_FEATURE_COLUMNS, "tlid", "n_vertices", "n_ranges")


def gazetteer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staging tables, publish a gazetteer of all counties and return its features."""
    staged = StagedStreets.read(spark, data_dir, read_checked_table)
    places = read_checked_table(spark, data_dir, "places")
    gazetteer = building.build_gazetteer(
        staged, places, resolve_output_folder(spark, "gazetteer")
    )
    return audit.audit_features(gazetteer).select(
        *_FEATURE_COLUMNS, "tlids", "n_edges", "n_ranges"
    )


def gazetteer_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lower half of the county codes, incrementally load all counties, and report what each county added."""
    staged = StagedStreets.read(spark, data_dir)
    path = resolve_output_folder(spark, "gazetteer")
    building.add_counties(_filter_lower_half_counties(staged), path)
    return building.add_counties(staged, path)


def gazetteer_update_regeocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode with half the counties, add the rest, and report which addresses gained a match, lost one or moved."""
    staged = StagedStreets.read(spark, data_dir)
    lexicon = load_lexicon(spark, data_dir)
    gazetteer_path = resolve_output_folder(spark, "gazetteer")
    results_path = resolve_output_folder(spark, "results")
    building.add_counties(
        _filter_lower_half_counties(staged),
        gazetteer_path,
        read_table(spark, data_dir, "places"),
    )
    initial_geocoder = Geocoder(model.StoredGazetteer(spark, gazetteer_path), lexicon)

    def update_gazetteer() -> None:
        building.add_counties(staged, gazetteer_path)
        maintenance.rebuild_place_keys(spark, gazetteer_path)
        maintenance.recluster(spark, gazetteer_path, catalog_prefix="scratch_updated_")

    # An open gazetteer is pinned to its version, so it can be read while newer versions are written.
    addresses = read_table(spark, data_dir, "addresses")
    run_concurrently(
        spark,
        lambda: updates.store_results(addresses, initial_geocoder, results_path),
        update_gazetteer,
    )
    return updates.update_results(
        Geocoder(model.StoredGazetteer(spark, gazetteer_path), lexicon), results_path
    )


def gazetteer_recluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a gazetteer, recluster it in lookup order and return a report verifying that no rows changed."""
    path = resolve_output_folder(spark, "gazetteer")
    building.build_gazetteer(
        StagedStreets.read(spark, data_dir), read_table(spark, data_dir, "places"), path
    )
    return maintenance.recluster(spark, path, catalog_prefix="scratch_gazetteer_")


def place_key_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the place table and recompute its phonetic keys using the rewrite rules."""
    store = TableStore(spark, resolve_output_folder(spark, "gazetteer"))
    store.replace(
        "place", conversion.add_city_phonetic_key(read_table(spark, data_dir, "places"))
    )
    store.publish()
    return maintenance.rebuild_place_keys(spark, store.path).select(
        "zip", "city", "state", "city_phone"
    )


def state_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all states, reload the first one that has edges, and return the stored row counts per state."""
    staged = StagedStreets.read(spark, data_dir)
    places = read_table(spark, data_dir, "places")
    path = resolve_output_folder(spark, "states")
    prefix = "scratch_staged_"
    store = states.load_states(staged, places, path, catalog_prefix=prefix)
    if states_with_edges := store.parts("street_edges"):
        store = states.load_states(
            staged, places, path, min(states_with_edges).lower(), prefix
        )
    return states.count_by_state(store)


def shapefile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input line shapefiles and their attributes into a staging table."""
    edges = loading.load_shapefiles(
        read_table(spark, data_dir, "landing_files"),
        resolve_output_folder(spark, "staging"),
    )
    return edges.select(
        "county", "record_no", "tlid", "mtfcc", "fullname", "zipl", "zipr", "the_geom"
    )


def attribute_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input street name and address range files into their staging tables."""
    loaded_by_layer = loading.load_attribute_files(
        read_table(spark, data_dir, "landing_files"),
        resolve_output_folder(spark, "staging"),
    )

    def select_attributes(layer: str, df: DataFrame) -> DataFrame:
        columns = (
            "tlid",
            "fullname",
            "name",
            "paflag",
            "fromhn",
            "tohn",
            "side",
            "zip",
        )
        exprs = (
            name if name in df.columns else f"other_attributes['{name}'] AS {name}"
            for name in columns
        )
        return df.selectExpr("county", f"'{layer}' AS layer", "record_no", *exprs)

    return DataFrame.union(
        *(select_attributes(layer, df) for layer, df in loaded_by_layer.items())
    )


def attribute_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sanitized column names and types for the fields of each standalone attribute file."""
    return file_sets.read_attribute_schemas(
        read_table(spark, data_dir, "landing_files")
    )


def attribute_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all standalone attribute files into one table, deriving the schema from their headers."""
    files = read_table(spark, data_dir, "landing_files").where(has_extension("dbf"))
    return load_table(
        files,
        resolve_output_folder(spark, "staging"),
        "attributes",
        attributes_only=True,
    ).read("attributes")


def edge_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ZIP codes that each edge belongs to."""
    return conversion.get_edge_zips(*_read_edges_and_ranges(spark, data_dir))


def packed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one line per named edge, packed as integer microdegrees and then unpacked."""
    edges = conversion.pack_edges(
        conversion.filter_named_edges(*_read_edges_and_ranges(spark, data_dir))
    )
    return with_columns(edges, line=unpack_line("packed"))


def house_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct address ranges with numeric bounds and the number of staged rows for each."""
    ranges = conversion.parse_house_ranges(read_table(spark, data_dir, "street_ranges"))
    return aggregate_by(ranges, conversion.RANGE_COLUMNS, copies="count(*)")


def side_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the house number extent on each side of an edge, and whether the numbers descend along the edge."""
    return lookups.side_extents(
        conversion.parse_house_ranges(read_table(spark, data_dir, "street_ranges"))
    )


def primary_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary city, state and county for each ZIP code."""
    return model.get_primary_places(read_table(spark, data_dir, "places"))


def street_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all intersections of two primary street names within the same ZIP code."""
    intersections = model.find_street_corners(
        build_unpersisted_gazetteer(spark, data_dir)
    )
    return intersections.select(
        "zip", "street1", "phone1", "street2", "phone2", "lon", "lat"
    )


def range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each county's address ranges for missing bounds, mixed parity, overlaps and missing edges."""
    ranges = conversion.parse_house_ranges(
        read_table(spark, data_dir, "street_ranges"), scope=["county"]
    )
    return audit.audit_ranges(ranges, packed_edges(spark, data_dir))


def _filter_lower_half_counties(staged: StagedStreets) -> StagedStreets:
    (median_county,) = (
        staged.counties()
        .selectExpr("get(sort_array(collect_list(county)), int(count(*)) div 2)")
        .first()
    )
    return staged.transform(lambda df: df.where(df.county < median_county))


def _read_edges_and_ranges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "street_edges"), read_table(
        spark, data_dir, "street_ranges"
    )
