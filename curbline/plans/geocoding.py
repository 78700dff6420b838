"""Queries that geocode each distinct address using the appropriate matching strategy."""

from pyspark.sql import DataFrame, SparkSession

from curbline.geocoding import exports
from curbline.geocoding.penalties import rated_candidates
from curbline.operators.scratch import (
    compact_scratch,
    materialize,
    resolve_output_folder,
)
from curbline.plans.inputs import build_unpersisted_geocoder, read_structured_requests
from curbline.sources.tables import read_table


@compact_scratch()
def geocode_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best results for each address, including ties, and write them as one JSON array per address."""
    results = build_unpersisted_geocoder(spark, data_dir).geocode(
        read_table(spark, data_dir, "addresses")
    )
    results = materialize(results, "results")
    exports.write_result_arrays(
        results, f"{resolve_output_folder(spark, 'export')}/results"
    )
    return results


def geocode_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each address, reporting the primary city, state and county of each result's ZIP code."""
    return build_unpersisted_geocoder(spark, data_dir).geocode(
        read_table(spark, data_dir, "addresses"), canonical=True
    )


def geocode_structured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first result for each known location's structured address fields, or nulls if there is no match."""
    requests = read_structured_requests(spark, data_dir)
    results = (
        build_unpersisted_geocoder(spark, data_dir)
        .first_form_results(requests)
        .drop("street1", "street2")
    )
    return (
        requests.select("request")
        .join(results, "request", "left")
        .withColumnRenamed("request", "location_id")
    )


@compact_scratch()
def geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's matches as a GeoJSON feature collection, and write the collections as JSON Lines."""
    collections = exports.feature_collections(
        read_table(spark, data_dir, "addresses"),
        build_unpersisted_geocoder(spark, data_dir),
    )
    collections = materialize(collections, "collections")
    exports.write_feature_collections(
        collections, f"{resolve_output_folder(spark, 'export')}/geojson"
    )
    return collections


def penalty_rated_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidates for each address, with their penalty ratings and standardised addresses."""
    return rated_candidates(
        read_table(spark, data_dir, "addresses"),
        build_unpersisted_geocoder(spark, data_dir),
    )
