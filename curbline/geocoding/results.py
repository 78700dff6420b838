"""Build the three types of geocoding result: house address, street intersection and place centre."""

from pyspark.sql import DataFrame

from curbline.functions.spelling import spelling_distance
from curbline.geocoding import scoring
from curbline.geocoding.interpolation import Placement, interpolate_house_locations
from curbline.geocoding.series import repartition_by_request, get_request_group_keys
from curbline.operators.frames import first_per_key, window_clause, with_columns
from curbline.operators.lookups import balanced_join, look_up, prune_scan
from curbline.operators.scratch import materialize
from curbline.operators.sizing import fits_broadcast, estimate_sort_partitions

# Result columns. Their order is also the tie-break order for equally good results.
RESULT_COLUMNS = "street street1 street2 zip city state fips_county prenum number lat lon precision score".split()

SIDE_KEY = ["tlid", "side", "area_no"]

# Ordered from most to least precise.
PRECISIONS = ["range", "street", "intersection", "zip", "city"]

_ROUNDED_SCORE_EXPR = f"round(score, {scoring.SCORE_DECIMALS}) AS score"

# Number of 64-bit words in a feature set's Bloom filter. Each feature sets one bit per word.
_BLOOM_FILTER_WORDS = 2

# Approximate in-memory size of the candidate streets' corners relative to the materialized candidates.
_CORNER_EXPANSION_FACTOR = 32


def _texts(*columns: str) -> list[str]:
    return [f"coalesce({column}, '') AS {column}" for column in columns]


def build_house_results(
    matches: DataFrame, sides: DataFrame, placement: Placement
) -> DataFrame:
    """Interpolate each best match along its edge at the assigned house number, or at the line's start without one."""
    houses = with_columns(
        look_up(matches, sides, SIDE_KEY),
        house="IF(has_number, coalesce(assigned, 0), 0)",
        flipped="flipped AND has_number",
        number="string(assigned)",
    )
    return interpolate_house_locations(houses, "house", placement).selectExpr(
        "request",
        "tlid",
        *_texts("street", "zip", "city", "state", "fips_county", "prenum", "number"),
        "lat",
        "lon",
        "precision",
        _ROUNDED_SCORE_EXPR,
    )


def build_corner_results(candidates: DataFrame, ends: DataFrame) -> DataFrame:
    """Return the top-scoring corners, i.e. endpoints shared by two candidate streets in the same ZIP.

    Corners are computed once per distinct candidate set, regardless of how many requests share it. Only the two
    streets with the lowest spelling distance at a point can score highest, so street pairs are never enumerated.
    """
    num_partitions = estimate_sort_partitions(candidates, _CORNER_EXPANSION_FACTOR)
    primary = repartition_by_request(candidates.where("paflag = 'P'"), num_partitions)
    zip_window = window_clause(get_request_group_keys(primary, "zip"))
    set_members = with_columns(
        primary,
        fids=f"sort_array(collect_set(fid) {zip_window})",
        **_bloom_filter_exprs("set", zip_window),
    )
    set_members = first_per_key(
        set_members, get_request_group_keys(set_members, "fid"), ["priority", "city"]
    ).where("size(fids) > 1")
    # Key each set by its hash, as with features: repeating the array on every member's endpoints would be quadratic.
    set_members = with_columns(set_members, fids="xxhash64(fids)")
    endpoints = _prefilter_corner_endpoints(
        set_members,
        (
            ends
            if fits_broadcast(ends)
            else prune_scan(ends, candidates, ["fid", "area_no"])
        ),
    )
    shared_endpoints = with_columns(
        endpoints, n_streets=f"count(*) {window_clause(['fids', 'lon', 'lat'])}"
    ).where("n_streets > 1")
    # With few corners overall, skew only comes from sets with many requests, which Spark splits automatically.
    join_keys = ["fids", "fid"]
    if fits_broadcast(ends):
        streets = set_members.join(shared_endpoints, join_keys)
    else:
        streets = balanced_join(
            set_members, materialize(shared_endpoints, "corners"), join_keys
        )
    streets = repartition_by_request(streets, num_partitions)
    rank_window = window_clause(
        get_request_group_keys(streets, "zip", "lon", "lat"),
        ["street_distance", "street", "street_phone"],
    )
    ranked = with_columns(
        streets,
        closeness=f"row_number() {rank_window}",
        second_street=f"lead(street) {rank_window}",
        second_distance=f"lead(street_distance) {rank_window}",
    )
    corners = with_columns(
        ranked.where("closeness = 1 AND second_street IS NOT NULL"),
        street1="least(street, second_street)",
        street2="greatest(street, second_street)",
    )
    score = scoring.score(
        scoring.spelling_points(
            "(street_distance + second_distance) / 2", scoring.STREET_WEIGHT
        ),
        scoring.spelling_points("city_distance", scoring.CITY_WEIGHT),
        scoring.field_points("''", "state", "zip"),
    )
    top_scoring = scoring.filter_top_scoring(with_columns(corners, score=score))
    return first_per_key(
        top_scoring,
        get_request_group_keys(top_scoring, "lon", "lat"),
        ["street1", "street2", "zip"],
    ).selectExpr(
        "request",
        "lon",
        "lat",
        *_texts("street1", "street2", "zip", "city", "state", "fips_county"),
        "'intersection' AS precision",
        _ROUNDED_SCORE_EXPR,
    )


def _prefilter_corner_endpoints(set_members: DataFrame, ends: DataFrame) -> DataFrame:
    """Return the member endpoints of each distinct ``fids`` set, dropping most that no other member shares.

    If two members share an endpoint, the Bloom filters of the set and the point have at least two bits in common
    in every word, unless both members hash to the same bit.
    """
    point_window = window_clause(["area_no", "lon", "lat"])
    ends_with_bloom = with_columns(
        ends,
        n_ending=f"count(*) {point_window}",
        **_bloom_filter_exprs("point", point_window),
    )
    distinct_sets = set_members.select(
        "fids", "fid", "area_no", *(f"set{n}" for n in range(_BLOOM_FILTER_WORDS))
    ).distinct()
    endpoints = look_up(distinct_sets, ends_with_bloom, ["fid", "area_no"])
    for n in range(_BLOOM_FILTER_WORDS):
        endpoints = endpoints.where(
            f"bit_count(set{n} & point{n}) > 1 OR bit_count(point{n}) < n_ending"
        )
    return endpoints.select("fids", "fid", "lon", "lat")


def _bloom_filter_exprs(name: str, window: str) -> dict[str, str]:
    bit_masks = (
        f"shiftleft(1L, int(shiftright(fid, {6 * n}) & 63))"
        for n in range(_BLOOM_FILTER_WORDS)
    )
    return {
        f"{name}{n}": f"bit_or({mask}) {window}" for n, mask in enumerate(bit_masks)
    }


def place_results(requests: DataFrame, primary: DataFrame | None = None) -> DataFrame:
    """Return the centres of each request's top-scoring places, one per city, optionally using primary place names."""
    places = requests.selectExpr(
        "request",
        "asked",
        "IF(is_only_city, city_text, cleaned) AS text",
        "inline(places)",
    ).withColumn("city_distance", spelling_distance("text", "city"))
    score = scoring.score(
        scoring.spelling_points("NULL", scoring.STREET_WEIGHT),
        scoring.spelling_points("city_distance", scoring.CITY_WEIGHT),
        scoring.field_points("''", "state", "zip"),
    )
    top_scoring = scoring.filter_top_scoring(with_columns(places, score=score))
    if primary is not None:
        top_scoring = join_primary_places(top_scoring, primary)
    return first_per_key(
        top_scoring, ["request", "city", "state"], ["zip", "lat", "lon"]
    ).selectExpr(
        "request",
        *_texts("city", "state", "zip", "fips_county"),
        "lat",
        "lon",
        "IF(zip = asked.zip, 'zip', 'city') AS precision",
        _ROUNDED_SCORE_EXPR,
    )


def join_primary_places(results: DataFrame, primary: DataFrame) -> DataFrame:
    """Join each result to every primary place in its ZIP, replacing the result's city, state and county."""
    place_names = primary.selectExpr("zip", "city", "state", *_texts("fips_county"))
    return look_up(results.drop("city", "state", "fips_county"), place_names, ["zip"])
