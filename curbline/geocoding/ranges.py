"""Match the requested house number to the address ranges of the top-scoring streets."""

from pyspark.sql import DataFrame

from curbline.functions.expressions import double, let
from curbline.gazetteer.model import Gazetteer
from curbline.gazetteer.range_index import (
    RANGE_KEY,
    RANGES_PER_FEATURE,
    BundleStep,
    join_near_ranges,
    make_range_filter_step,
)
from curbline.geocoding import scoring
from curbline.geocoding.series import (
    repartition_by_request,
    get_request_group_keys,
    join_request_names,
)
from curbline.operators.frames import first_per_key, window_clause, with_columns
from curbline.operators.scratch import compact_scratch
from curbline.operators.sizing import estimate_sort_partitions

MATCH_COLUMNS = "street zip city state fips_county assigned tlid side prenum precision score".split()
POINT_COLUMNS = (
    "street_points city_points field_points number_points parity_points".split()
)

# Approximate in-memory size of a street's (street, nearby range) pairs relative to the materialized street.
_PAIR_EXPANSION_FACTOR = 256


def number_match_exprs(fromhn: str, tohn: str) -> dict[str, str]:
    """Return SQL expressions that match the requested house number to a range. Null bounds count as 0.

    Inside the range, ``precision`` is 'range' and ``assigned`` is the requested number. Outside it, they
    are 'street' and the nearest bound. ``gap`` is the distance to the nearest bound.
    """
    from_bound = f"coalesce({fromhn}, 0)"
    to_bound = f"coalesce({tohn}, 0)"
    from_gap = f"abs({from_bound} - asked.number)"
    to_gap = f"abs({to_bound} - asked.number)"
    in_range = f"asked.number >= least({from_bound}, {to_bound}) AND asked.number <= greatest({from_bound}, {to_bound})"
    return {
        "gap": f"least({from_gap}, {to_gap})",
        "precision": f"IF({in_range}, 'range', 'street')",
        "assigned": f"CASE WHEN {in_range} THEN asked.number WHEN {from_gap} < {to_gap} THEN {fromhn} ELSE {tohn} END",
    }


@compact_scratch()
def nearest_ranges(
    streets: DataFrame, gazetteer: Gazetteer, names: DataFrame | None = None
) -> DataFrame:
    """Return the ranges nearest to the requested house number on each request's materialized best streets.

    Adds the columns from :func:`number_match_exprs`. Ranges that match the requested prefix exactly exclude all
    others. Only the feature and house number are sent to the range join. Ranges are returned as arrays and exploded
    after the last shuffle. If the materialized requests are passed as ``names``, that shuffle also adds the request
    ``name`` to each row.
    """
    feature_keys = ["request", "fid", "area_no"]

    def attach_ranges_to_streets(range_bundles: DataFrame) -> DataFrame:
        # Use a union and a window: a join would partition by all three keys, so ranking by request
        # would then have to shuffle the exploded pairs.
        unioned = streets.unionByName(
            range_bundles.select(*feature_keys, "ranges"), allowMissingColumns=True
        )
        num_partitions = estimate_sort_partitions(streets, _PAIR_EXPANSION_FACTOR)
        unioned = (
            repartition_by_request(unioned, num_partitions)
            if names is None
            else join_request_names(unioned, names, num_partitions)
        )
        with_ranges = with_columns(
            unioned,
            found=f"flatten(collect_list(ranges) {window_clause(get_request_group_keys(unioned, 'fid', 'area_no'))})",
        )
        return (
            with_ranges.where("ranges IS NULL")
            .drop("ranges")
            .withColumnRenamed("found", "ranges")
        )

    probes = streets.where("leads_feature").selectExpr(
        *feature_keys, "n_features", "struct(asked.number) AS asked"
    )
    pairs = with_columns(
        join_near_ranges(
            probes,
            gazetteer.range_lookup,
            gazetteer.list_lookup,
            _make_range_pruning_step(),
            attach_ranges_to_streets,
        ),
        has_prefix="coalesce(prenum = asked.prenum, false)",
        **number_match_exprs("fromhn", "tohn"),
    )
    # A feature has one row per place in its ZIP; dense_rank counts these duplicates as one pair.
    order_by = [
        "has_prefix DESC",
        "gap",
        *RANGE_KEY,
        "street",
        "street_phone",
        "paflag",
        "zip",
    ]
    rank_window = window_clause(get_request_group_keys(pairs), order_by)
    keep_condition = f"""has_prefix = first(has_prefix) {rank_window}
        AND dense_rank() {rank_window} <= {RANGES_PER_FEATURE} * n_features"""
    return with_columns(pairs, kept=keep_condition).where("kept")


def _make_range_pruning_step() -> BundleStep:
    """Build a step that drops a range if closer ranges in its bundle already fill the per-request limit.

    Only unprefixed ranges are compared, since a prefixed range can exclude all others regardless of distance.
    """
    gap = number_match_exprs("near.fromhn", "near.tohn")["gap"]
    max_ranges = f"{RANGES_PER_FEATURE} * n_features"
    unprefixed_gaps = f"sort_array(transform(filter(ranges, near -> near.prenum = ''), near -> {gap}))"
    pruned_ranges = let(
        f"filter(ranges, near -> coalesce(near.prenum != '' OR {gap} <= widest, true))",
        widest=f"get({unprefixed_gaps}, {max_ranges} - 1)",
    )
    return make_range_filter_step(
        f"IF(size(ranges) > {max_ranges}, {pruned_ranges}, ranges)"
    )


def best_matches(pairs: DataFrame) -> DataFrame:
    """Rescore the output of :func:`nearest_ranges` with the house number and keep the top-scoring edges.

    A best street with no nearby range still competes with its street-level score; if it is the only top scorer,
    the request has no match. Addresses without a house number are deduplicated to one edge per street and ZIP.
    """
    with_points = with_columns(
        pairs,
        zip="range_zip",
        field_points=scoring.field_points("prenum", "state", "range_zip"),
        number_points=scoring.number_points(),
        parity_points=scoring.parity_points(),
    )
    rescored = with_columns(
        with_points, street_score="score", score=scoring.score(*POINT_COLUMNS)
    )
    request_window = window_clause(get_request_group_keys(pairs))
    max_score = f"greatest(max(score) {request_window}, IF(size(collect_set(fid) {request_window}) < n_features, street_score, NULL))"
    top_scoring = with_columns(rescored, highest=max_score).where(
        f"highest - score <= {double(scoring.SCORE_TOLERANCE)}"
    )
    order_by = ["street_distance", *MATCH_COLUMNS]
    best_per_edge = first_per_key(
        top_scoring, get_request_group_keys(pairs, "tlid"), order_by
    )
    street_window = window_clause(
        get_request_group_keys(pairs, "street", "zip"), order_by
    )
    ranked = with_columns(best_per_edge, street_rank=f"row_number() {street_window}")
    matches = ranked.where("asked.has_number OR street_rank = 1")
    return matches.select(
        "request", "area_no", "asked.has_number", *MATCH_COLUMNS, *POINT_COLUMNS
    )
