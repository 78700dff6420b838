"""Batch address geocoding and street-network analytics on Spark."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from curbline.batch import files, status, updates
from curbline.batch.cache import ResultCache
from curbline.evaluation import (
    confidence,
    errors,
    matrix,
    outputs,
    regression,
    sample,
    timings,
)
from curbline.functions.lexicon import Lexicon
from curbline.functions.us_lexicon import us_lexicon
from curbline.gazetteer import building, loading, maintenance, states
from curbline.gazetteer.model import StoredGazetteer
from curbline.gazetteer.staging import StagedStreets
from curbline.geocoding import exports
from curbline.geocoding.geocoder import Geocoder
from curbline.geocoding.interpolation import Placement
from curbline.geocoding.penalties import rated_candidates
from curbline.operators.lookups import left_join_lookup
from curbline.operators.scratch import OUTPUT_DIR_CONF, materialize
from curbline.plans.catalog import get_named_queries
from curbline.sources import address_files, layers
from curbline.sources.address_files import AddressFiles, read_addresses
from curbline.sources.csv_files import read_csv, write_csv
from curbline.sources.file_sets import (
    DEFAULT_ENCODING,
    EMPTY_SHAPE_POLICIES,
    MAX_COLUMNS,
)
from curbline.sources.folders import read_folder
from curbline.sources.tables import read_checked_table
from curbline.streaming import deliveries

Job = Callable[[SparkSession, Namespace], object]

_COMMANDS: dict[Job, Sequence[tuple[str, dict]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(prog="curbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, kwargs in arguments:
            subparser.add_argument(name, **kwargs)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbline").setLevel(logging.INFO)
    options.job(SparkSession.builder.appName("curbline").getOrCreate(), options)


def _register_command(*arguments: tuple[str, dict]) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[job] = arguments
        return job

    return register


def _argument(name: str, description: str, **kwargs: object) -> tuple[str, dict]:
    return name, {"help": description, **kwargs}


def _threshold(text: str) -> float | None:
    return None if text == "all" else float(text)


_DATA_ARG = _argument("data", "folder of input tables, each called NAME.parquet")
_LANDING_ARG = _argument("landing", "folder of delivered county files, zipped or loose")
_GAZETTEER_ARG = _argument("gazetteer", "folder of the stored gazetteer")
_STAGING_ARG = _argument("staging", "folder of the stored staging tables")
_ADDRESSES_ARG = _argument(
    "addresses", "CSV file or folder with a column called address"
)
_LOCATIONS_ARG = _argument("locations", "CSV file or folder of known locations")
_OUTPUT_ARG = _argument("output", "folder to write")
_ENCODING_ARG = _argument(
    "--encoding", "character set of the attribute files", default=DEFAULT_ENCODING
)
_MODE_ARG = _argument(
    "--mode", "what to do with the table", choices=layers.LOAD_MODES, default="create"
)
_EMPTY_SHAPES_ARG = _argument(
    "--empty-shapes",
    "what to do with them",
    choices=EMPTY_SHAPE_POLICIES,
    default="insert",
)
_FILES_ARG = _argument(
    "files", "folder tree of shapefiles or attribute files, zipped or loose"
)
_RUNS_ARG = _argument("runs", "folder tree of CONTAINER-...-STATE.csv files")
_LEXICON_ARG = _argument(
    "--lexicon",
    "Parquet table of kind, term and standard; a small US lexicon by default",
)
_GEOCODER_ARGS = (
    _argument("--gazetteer", "folder of the stored gazetteer", required=True),
    _LEXICON_ARG,
    _argument(
        "--exact-longitude",
        "place houses exactly beside their street's line",
        action="store_true",
    ),
)


def _load_lexicon(spark: SparkSession, options: Namespace) -> Lexicon:
    return (
        Lexicon.from_table(spark.read.parquet(options.lexicon))
        if options.lexicon
        else us_lexicon()
    )


def _geocoder(spark: SparkSession, options: Namespace) -> Geocoder:
    placement = Placement(shorten_longitude=not options.exact_longitude)
    return Geocoder(
        StoredGazetteer(spark, options.gazetteer),
        _load_lexicon(spark, options),
        placement,
    )


def _staged(spark: SparkSession, options: Namespace) -> StagedStreets:
    return StagedStreets.read(spark, options.data, read_checked_table)


@_register_command(
    _LANDING_ARG,
    _GAZETTEER_ARG,
    _argument("counties", "county codes; all delivered ones by default", nargs="*"),
    _argument(
        "--places",
        "Parquet table of places, stored if the gazetteer is new",
        required=True,
    ),
    _ENCODING_ARG,
)
def import_counties(spark: SparkSession, options: Namespace) -> None:
    """Import county files from the landing directory into a new or existing gazetteer."""
    files_df = read_folder(spark, options.landing)
    places_df = spark.read.parquet(options.places)
    loading.import_counties(
        files_df,
        places_df,
        options.gazetteer,
        options.counties or None,
        options.encoding,
    )


@_register_command(_DATA_ARG, _GAZETTEER_ARG)
def build_gazetteer(spark: SparkSession, options: Namespace) -> None:
    """Build a gazetteer from the staged tables of all counties at once."""
    building.build_gazetteer(
        _staged(spark, options),
        read_checked_table(spark, options.data, "places"),
        options.gazetteer,
    )


@_register_command(_DATA_ARG, _GAZETTEER_ARG)
def add_counties(spark: SparkSession, options: Namespace) -> None:
    """Add the staged counties that are not yet in the gazetteer."""
    building.add_counties(
        _staged(spark, options),
        options.gazetteer,
        read_checked_table(spark, options.data, "places"),
    )


@_register_command(_GAZETTEER_ARG)
def recluster(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a gazetteer in lookup order and show that no row changed."""
    maintenance.recluster(spark, options.gazetteer).show()


@_register_command(_GAZETTEER_ARG)
def rebuild_place_keys(spark: SparkSession, options: Namespace) -> None:
    """Recompute the phonetic keys of a gazetteer's cities."""
    maintenance.rebuild_place_keys(spark, options.gazetteer)


@_register_command(_GAZETTEER_ARG)
def rebuild_lookups(spark: SparkSession, options: Namespace) -> None:
    """Build the geocoding lookup tables for a gazetteer that was stored without them."""
    maintenance.rebuild_lookups(spark, options.gazetteer)


@_register_command(
    _DATA_ARG,
    _STAGING_ARG,
    _argument("--states", "comma-separated state codes in any case; all by default"),
)
def load_states(spark: SparkSession, options: Namespace) -> None:
    """Write the staged tables by state, or reload selected states."""
    places_df = read_checked_table(spark, options.data, "places")
    states.load_states(
        _staged(spark, options), places_df, options.staging, options.states
    )


@_register_command(
    _LANDING_ARG, _STAGING_ARG, _MODE_ARG, _EMPTY_SHAPES_ARG, _ENCODING_ARG
)
def load_shapefiles(spark: SparkSession, options: Namespace) -> None:
    """Load line shapefiles from the landing directory into a staging table."""
    files_df = read_folder(spark, options.landing)
    loading.load_shapefiles(
        files_df, options.staging, options.mode, options.empty_shapes, options.encoding
    )


@_register_command(
    _FILES_ARG,
    _STAGING_ARG,
    _argument("table", "name of the table"),
    _MODE_ARG,
    _EMPTY_SHAPES_ARG,
    _argument(
        "--attributes-only",
        "load the records that are not deleted, without shapes",
        action="store_true",
    ),
    _ENCODING_ARG,
    _argument(
        "--max-columns",
        "most attributes that the table may have",
        type=int,
        default=MAX_COLUMNS,
    ),
)
def load_table(spark: SparkSession, options: Namespace) -> None:
    """Load point, line, polygon or attribute files into a table, inferring the schema from their headers."""
    load_args = (
        options.mode,
        options.empty_shapes,
        options.attributes_only,
        options.encoding,
        options.max_columns,
    )
    layers.load_table(
        read_folder(spark, options.files), options.staging, options.table, *load_args
    )


@_register_command(_FILES_ARG, _STAGING_ARG, _ENCODING_ARG)
def load_polygons(spark: SparkSession, options: Namespace) -> None:
    """Load polygon and point shapefiles with the schema that the polygon jobs expect."""
    layers.load_polygons(
        read_folder(spark, options.files), options.staging, options.encoding
    )


@_register_command(_FILES_ARG, _STAGING_ARG, _ENCODING_ARG)
def load_routes(spark: SparkSession, options: Namespace) -> None:
    """Load line shapefiles, including Z and M values, with the schema that the route jobs expect."""
    layers.load_routes(
        read_folder(spark, options.files), options.staging, options.encoding
    )


@_register_command(_LANDING_ARG, _STAGING_ARG, _ENCODING_ARG)
def load_attributes(spark: SparkSession, options: Namespace) -> None:
    """Append street names and address ranges from the landing directory to their staging tables."""
    files_df = read_folder(spark, options.landing)
    loading.load_attribute_files(files_df, options.staging, options.encoding)


@_register_command(
    _ADDRESSES_ARG,
    _argument(
        "target", "folder of the store to fill, which the geocoding commands can read"
    ),
)
def load_addresses(spark: SparkSession, options: Namespace) -> None:
    """Load address files of any size into a table, preserving all values and each record's position."""
    address_files.load_addresses(spark, options.addresses, options.target)


@_register_command(
    _ADDRESSES_ARG,
    _OUTPUT_ARG,
    _argument(
        "threshold",
        "least score of a precise match, or 'all'",
        nargs="?",
        default="all",
        type=_threshold,
    ),
    *_GEOCODER_ARGS,
)
def geocode(spark: SparkSession, options: Namespace) -> None:
    """Geocode address files and write every row as CSV with its best match."""
    geocoder = _geocoder(spark, options)
    geocoded_df = files.geocode_files(
        options.addresses, options.output, geocoder, options.threshold
    )
    if options.threshold is not None:
        files.log_outcome_summary(files.summarise_outcomes(geocoded_df))


@_register_command(
    _ADDRESSES_ARG,
    _argument("output", "folder in which geocoded_NAME is written or continued"),
    _argument(
        "--chunk-rows",
        "rows per unit of restart",
        type=int,
        default=status.DEFAULT_CHUNK_ROWS,
    ),
    *_GEOCODER_ARGS,
)
def geocode_chunks(spark: SparkSession, options: Namespace) -> None:
    """Geocode in resumable chunks, adding a status and a standardised address to every row."""
    geocoder = _geocoder(spark, options)
    output_path = status.geocode_in_chunks(
        options.addresses, options.output, geocoder, options.chunk_rows
    )
    status.count_statuses(read_csv(spark, output_path)).show()


@_register_command(
    _argument("inbox", "folder in which CSV files arrive"),
    _OUTPUT_ARG,
    _argument(
        "--schema",
        "columns of the files, such as 'id bigint, address string'",
        required=True,
    ),
    _argument("--files-per-delivery", "most files to take at a time", type=int),
    _argument(
        "--counts",
        "keep running status counts instead of the rows",
        action="store_true",
    ),
    *_GEOCODER_ARGS,
)
def geocode_arrivals(spark: SparkSession, options: Namespace) -> None:
    """Geocode the files that have arrived since the last run."""
    job = deliveries.count_arrivals if options.counts else deliveries.geocode_arrivals
    stream_df = deliveries.watch_folder(
        spark, options.inbox, options.schema, options.files_per_delivery
    )
    job(stream_df, options.output, _geocoder(spark, options))


@_register_command(
    _ADDRESSES_ARG,
    _OUTPUT_ARG,
    _argument(
        "--format",
        "what to write",
        choices=("json", "canonical-json", "geojson", "rated-csv"),
        default="json",
    ),
    *_GEOCODER_ARGS,
)
def export_matches(spark: SparkSession, options: Namespace) -> None:
    """Export all matches for each distinct address."""
    addresses_df = read_addresses(spark, options.addresses)
    geocoder = _geocoder(spark, options)
    if options.format == "geojson":
        exports.write_feature_collections(
            exports.feature_collections(addresses_df, geocoder), options.output
        )
    elif options.format == "rated-csv":
        write_csv(rated_candidates(addresses_df, geocoder), options.output)
    else:
        results_df = materialize(
            geocoder.geocode(addresses_df, options.format == "canonical-json"),
            "results",
        )
        exports.write_result_arrays(results_df, options.output)


@_register_command(
    _ADDRESSES_ARG, _argument("cache", "folder of the result cache"), *_GEOCODER_ARGS
)
def refresh_cache(spark: SparkSession, options: Namespace) -> None:
    """Add uncached addresses to a result cache."""
    source = AddressFiles(spark, options.addresses)
    file_times_df = source.files.selectExpr("file_name", "modified_at AS received_at")
    addresses_df = left_join_lookup(
        source.records().select("fields.address", "file_name"),
        file_times_df,
        "file_name",
    )
    ResultCache(_geocoder(spark, options), options.cache).refresh(addresses_df)


@_register_command(_ADDRESSES_ARG, _OUTPUT_ARG, *_GEOCODER_ARGS)
def store_results(spark: SparkSession, options: Namespace) -> None:
    """Store the top result for each address, for incremental updates as counties are added."""
    updates.store_results(
        read_addresses(spark, options.addresses),
        _geocoder(spark, options),
        options.output,
    )


@_register_command(
    _argument("results", "folder of the stored results"), *_GEOCODER_ARGS
)
def update_results(spark: SparkSession, options: Namespace) -> None:
    """Re-geocode the stored addresses that newly added counties may affect, and count the changes."""
    updates.update_results(_geocoder(spark, options), options.results).groupBy(
        "change"
    ).count().show()


@_register_command(_LOCATIONS_ARG, _OUTPUT_ARG)
def prepare_sample(spark: SparkSession, options: Namespace) -> None:
    """Write one geocoder input per state that has a full set of known locations."""
    sample.prepare_sample(spark, options.locations, options.output)


@_register_command(
    _LOCATIONS_ARG,
    _OUTPUT_ARG,
    _argument("timings", "folder of the timing log to append to"),
    *_GEOCODER_ARGS,
)
def measure_accuracy(spark: SparkSession, options: Namespace) -> None:
    """Geocode known locations and write their distance errors."""
    locations_df = sample.read_locations(spark, options.locations)
    regression.run_regression(
        locations_df, lambda: _geocoder(spark, options), options.output, options.timings
    )


@_register_command(
    _LOCATIONS_ARG,
    _DATA_ARG,
    _OUTPUT_ARG,
    _argument(
        "--only-selected",
        "run only the states that have a full set of locations",
        action="store_true",
    ),
    _argument(
        "--pick",
        "which rated candidate to write",
        choices=errors.PICKS,
        default="highest",
    ),
    _LEXICON_ARG,
)
def compare_matchers(spark: SparkSession, options: Namespace) -> None:
    """Run both matchers on every state's known locations, and write their outputs, errors and timings."""
    locations_df = sample.read_locations(spark, options.locations)
    reference_data = (
        _staged(spark, options),
        read_checked_table(spark, options.data, "places"),
        _load_lexicon(spark, options),
    )
    matrix.run_matrix(
        locations_df,
        *reference_data,
        options.output,
        options.only_selected,
        options.pick,
    )


@_register_command(_LOCATIONS_ARG, _OUTPUT_ARG, *_GEOCODER_ARGS)
def train_confidence(spark: SparkSession, options: Namespace) -> None:
    """Train the geocode confidence model on known locations and save it."""
    locations_df = sample.read_locations(spark, options.locations)
    confidence.ConfidenceModel.train(
        confidence.label_sample(locations_df, _geocoder(spark, options)), options.output
    )


@_register_command(
    _ADDRESSES_ARG,
    _argument("model", "folder of the stored confidence model"),
    _OUTPUT_ARG,
    *_GEOCODER_ARGS,
)
def score_confidence(spark: SparkSession, options: Namespace) -> None:
    """Write every row as CSV with its coordinates and the probability that they are close to the true location."""
    model = confidence.ConfidenceModel.load(spark, options.model)
    predictors_df = confidence.add_geocode_predictors(
        read_addresses(spark, options.addresses), _geocoder(spark, options)
    )
    write_csv(model.predict(predictors_df), options.output)


@_register_command(_RUNS_ARG, _STAGING_ARG)
def load_runs(spark: SparkSession, options: Namespace) -> None:
    """Load the CSV files of earlier geocoder runs, including ratings, into typed tables."""
    outputs.load_run_outputs(read_folder(spark, options.runs), options.staging)


@_register_command(_RUNS_ARG, _OUTPUT_ARG)
def report_errors(spark: SparkSession, options: Namespace) -> None:
    """Write the per-point and mean distance errors of earlier geocoder runs."""
    errors_df = materialize(
        errors.with_distance(outputs.parse_run_files(read_folder(spark, options.runs))),
        "runs",
    )
    errors.write_point_errors(errors_df, f"{options.output}/distances")
    write_csv(errors.mean_errors(errors_df), f"{options.output}/means")


@_register_command(
    _argument("timings", "file or folder of the timing log"), _OUTPUT_ARG
)
def report_timings(spark: SparkSession, options: Namespace) -> None:
    """Write a timing log as CSV and show the mean timings of each geocoder."""
    timings.report_timings(
        timings.read_log(spark, options.timings), options.output
    ).show()


@_register_command()
def list_queries(spark: SparkSession, options: Namespace) -> None:
    """List all named queries with their descriptions."""
    for name, query_fn in get_named_queries().items():
        print(f"{name}: {query_fn.__doc__}")


@_register_command(
    _argument(
        "name", "see list-queries", choices=sorted(get_named_queries()), metavar="NAME"
    ),
    _DATA_ARG,
    _OUTPUT_ARG,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query and write its result as Parquet; any side outputs go to OUTPUT-files."""
    spark.conf.set(OUTPUT_DIR_CONF, f"{options.output.rstrip('/')}-files")
    try:
        get_named_queries()[options.name](spark, options.data).write.parquet(
            options.output
        )
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
