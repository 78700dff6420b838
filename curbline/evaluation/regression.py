"""Accuracy evaluation of the Curbline geocoder on the test set."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from curbline.batch.files import IS_STREET_LEVEL
from curbline.batch.rows import with_matches
from curbline.evaluation.errors import with_distance
from curbline.evaluation.timings import append_measurement
from curbline.geocoding.geocoder import Geocoder
from curbline.operators.concurrency import run_concurrently
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.scratch import materialize
from curbline.sources.csv_files import write_csv

# Maximum distance from the true location for a geocode to count as close.
CLOSE_THRESHOLD_METERS = 100

_THRESHOLD_STEP_PERCENT = 5


def measure_geocode_errors(sample_df: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Add each test row's best match and, where it can be computed, the ``distance`` to the true location."""
    return with_distance(with_matches(sample_df, geocoder))


def run_regression(
    sample_df: DataFrame,
    geocoder_factory: Callable[[], Geocoder],
    output_dir: str,
    timing_log: str,
) -> DataFrame:
    """Build a geocoder, geocode the test set, and return the mean errors by state and precision.

    Writes the CSV directories ``geocoded`` (partitioned by state), ``distances`` and ``means``
    under ``output_dir``, and appends the build and run times to the timing log.
    """
    start_time = time.perf_counter()
    geocoder = geocoder_factory()
    build_end_time = time.perf_counter()
    errors_df = materialize(measure_geocode_errors(sample_df, geocoder), "measured")
    end_time = time.perf_counter()

    means_df = aggregate_by(
        errors_df.fillna("none", ["precision"]),
        ["state_abbr", "precision"],
        n_rows="count(*)",
        n_measured="count(distance)",
        avg_dist_meters="avg(distance)",
    )
    distances_df = errors_df.where("distance IS NOT NULL").select(
        "loc_id", "state_abbr", "distance"
    )
    run_concurrently(
        geocoder.spark,
        lambda: write_csv(
            errors_df.drop("distance"), f"{output_dir}/geocoded", "state_abbr"
        ),
        lambda: write_csv(distances_df, f"{output_dir}/distances"),
        lambda: write_csv(means_df, f"{output_dir}/means"),
        lambda: append_measurement(
            geocoder.spark,
            timing_log,
            "all",
            "curbline",
            build_end_time - start_time,
            end_time - build_end_time,
        ),
    )
    return means_df


def compute_threshold_curve(errors_df: DataFrame) -> DataFrame:
    """Return the number and accuracy of accepted rows at score thresholds from 0 to 100 percent."""
    score_stats_df = aggregate_by(
        with_columns(
            errors_df, permille=f"IF({IS_STREET_LEVEL}, int(rint(score * 1000)), NULL)"
        ),
        ["permille"],
        n="count(*)",
        n_close=f"count_if(distance <= {CLOSE_THRESHOLD_METERS})",
        n_measured="count(distance)",
        meters="sum(distance)",
    )
    # There are at most 1002 distinct scores. The global aggregation yields one row even for empty input.
    by_threshold_df = (
        aggregate_by(score_stats_df, [], scores="collect_list(struct(*))")
        .selectExpr(
            "scores",
            f"explode(sequence(0, 100, {_THRESHOLD_STEP_PERCENT})) AS threshold_percent",
        )
        .selectExpr("threshold_percent", "inline_outer(scores)")
    )
    accepted_filter = "FILTER (WHERE permille >= 10 * threshold_percent)"
    return aggregate_by(
        by_threshold_df,
        ["threshold_percent"],
        n_total="coalesce(sum(n), 0)",
        n_accepted=f"coalesce(sum(n) {accepted_filter}, 0)",
        n_close=f"coalesce(sum(n_close) {accepted_filter}, 0)",
        avg_dist_meters=f"try_divide(sum(meters) {accepted_filter}, sum(n_measured) {accepted_filter})",
    )
