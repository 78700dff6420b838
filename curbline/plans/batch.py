"""Batch queries over the rows of the input address files."""

from pyspark.sql import DataFrame, SparkSession

from curbline.batch import areas, files, households, profile, status
from curbline.batch.cache import ARRIVAL_ORDER_COLUMNS, ResultCache
from curbline.operators.frames import aggregate_by
from curbline.operators.lookups import with_join_hint
from curbline.operators.numbering import number_rows
from curbline.operators.scratch import materialize, resolve_output_folder
from curbline.plans.inputs import build_unpersisted_geocoder, load_lexicon
from curbline.sources.tables import read_table

SCORE_THRESHOLD = 0.5
FREQUENT_ADDRESS_FRACTION = 0.002


def batch_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each outcome class at the default score threshold."""
    addresses = aggregate_by(
        read_table(spark, data_dir, "addresses"), ["address"], copies="count(*)"
    )
    classified = files.geocode_rows(
        addresses, build_unpersisted_geocoder(spark, data_dir), SCORE_THRESHOLD
    )
    summary = materialize(
        files.summarise_outcomes(classified, weight="copies"), "summary"
    )
    files.log_outcome_summary(summary)
    return summary


def run_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the totals, failures, success rate and throughput of a geocoding run, per input file."""
    return status.build_run_report(
        read_table(spark, data_dir, "addresses"),
        build_unpersisted_geocoder(spark, data_dir),
    )


def geocode_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a cache from the first half of the files, refresh it with the rest, and report cache usage per file."""
    addresses = read_table(spark, data_dir, "addresses")
    geocoder = build_unpersisted_geocoder(spark, data_dir)
    numbered_files = number_rows(
        addresses.select(*ARRIVAL_ORDER_COLUMNS).distinct(),
        ARRIVAL_ORDER_COLUMNS,
        "file_no",
    )
    midpoint = (numbered_files.count() + 1) // 2
    path = resolve_output_folder(spark, "cache")
    for batch_filter in (f"file_no <= {midpoint}", f"file_no > {midpoint}"):
        ResultCache(geocoder, path).refresh(
            addresses.join(
                with_join_hint(numbered_files.where(batch_filter)),
                "file_name",
                "left_semi",
            )
        )
    return ResultCache(geocoder, path).usage_by_file(addresses)


def geocoded_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the precisely geocoded rows and records in each block, district and water body."""
    addresses, shapes = (
        read_table(spark, data_dir, table) for table in ("addresses", "area_shapes")
    )
    return areas.aggregate_by_area(
        addresses, shapes, build_unpersisted_geocoder(spark, data_dir), SCORE_THRESHOLD
    )


def address_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each street address so that households can be deduplicated."""
    return households.cluster_spellings(
        read_table(spark, data_dir, "addresses"), load_lexicon(spark, data_dir)
    )


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct addresses per site and across all sites."""
    return profile.estimate_distinct_texts_by_site(
        read_table(spark, data_dir, "addresses")
    )


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent address strings, which are candidates for the institution and placeholder lists."""
    return profile.find_frequent_texts(
        read_table(spark, data_dir, "addresses"), FREQUENT_ADDRESS_FRACTION
    )
