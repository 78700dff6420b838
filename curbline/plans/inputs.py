"""Shared inputs for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.lexicon import Lexicon
from curbline.gazetteer.building import build_gazetteer
from curbline.gazetteer.model import DerivedGazetteer, Gazetteer
from curbline.gazetteer.staging import StagedStreets
from curbline.geocoding.geocoder import Geocoder, deduplicate_addresses
from curbline.geocoding.parsing import FORM_FIELDS
from curbline.operators.frames import first_per_key
from curbline.operators.scratch import create_scratch_folder
from curbline.sources.tables import read_table


def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the lexicon from ``data_dir``."""
    return Lexicon.from_table(read_table(spark, data_dir, "lexicon"))


def build_unpersisted_gazetteer(spark: SparkSession, data_dir: str) -> Gazetteer:
    """Build a gazetteer from the staging tables in ``data_dir`` without persisting it."""
    return DerivedGazetteer(
        StagedStreets.read(spark, data_dir), read_table(spark, data_dir, "places")
    )


def build_unpersisted_geocoder(spark: SparkSession, data_dir: str) -> Geocoder:
    """Build a geocoder backed by :func:`build_unpersisted_gazetteer`."""
    return Geocoder(
        build_unpersisted_gazetteer(spark, data_dir), load_lexicon(spark, data_dir)
    )


def build_persisted_geocoder(spark: SparkSession, data_dir: str) -> Geocoder:
    """Build and publish a gazetteer, then return a geocoder backed by the stored copy."""
    staged = StagedStreets.read(spark, data_dir)
    places = read_table(spark, data_dir, "places")
    return Geocoder(
        build_gazetteer(staged, places, create_scratch_folder(spark, "gazetteer")),
        load_lexicon(spark, data_dir),
    )


def read_address_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one request per distinct address in the address files."""
    return deduplicate_addresses(read_table(spark, data_dir, "addresses"))


def read_structured_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one request per known location, keeping the first row when ordered by ``FORM_FIELDS``."""
    requests = read_table(spark, data_dir, "known_locations").selectExpr(
        "location_id AS request", *FORM_FIELDS
    )
    return first_per_key(requests, ["request"], FORM_FIELDS)
