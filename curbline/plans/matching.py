"""Queries that expose the intermediate output of each matching stage, to explain how an address was geocoded."""

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.spelling import spelling_distance
from curbline.functions.text import shortest_text
from curbline.gazetteer import conversion, lookups
from curbline.gazetteer.model import Gazetteer
from curbline.gazetteer.range_index import RANGE_KEY
from curbline.geocoding import places, ranges, results, scoring, streets, terms
from curbline.geocoding.geocoder import SearchContext
from curbline.geocoding.interpolation import Placement, interpolate_house_locations
from curbline.geocoding.parsing import is_intersection_address
from curbline.geocoding.series import get_request_group_keys, join_request_names
from curbline.operators.concurrency import run_concurrently
from curbline.operators.frames import with_columns
from curbline.operators.scratch import compact_scratch, materialize
from curbline.operators.sizing import estimate_sort_partitions
from curbline.plans.gazetteer import packed_edges
from curbline.plans.inputs import (
    read_address_requests,
    build_unpersisted_gazetteer,
    load_lexicon,
)
from curbline.sources.tables import read_table

_ADDRESS_EXPR = "request AS address"
_FEATURE_COLUMNS = ["street", "street_phone", "paflag", "zip"]
_RANGE_LOOKUPS = ("range_lookup", "list_lookup")


def place_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate places for each address, matched by ZIP code with a fallback to the city's phonetic key."""
    lexicon = load_lexicon(spark, data_dir)
    addresses = places.parse_text_requests(
        read_address_requests(spark, data_dir), lexicon
    )
    candidates = places.find_place_candidates(
        addresses, _read_keyed_places(spark, data_dir), lexicon
    )
    with_cities = with_columns(
        candidates,
        city_text=shortest_text(terms.city_strings(lexicon)),
        city="place.city",
    )
    return with_cities.withColumn(
        "city_distance", spelling_distance("city_text", "city")
    ).selectExpr(
        _ADDRESS_EXPR,
        "place.zip",
        "city",
        "place.state",
        "place.priority",
        "found_by",
        "city_distance",
    )


def street_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's street text with the city removed, and the word n-grams used as street lookup terms."""
    lexicon = load_lexicon(spark, data_dir)
    addresses = places.parse_text_requests(
        read_address_requests(spark, data_dir), lexicon
    )
    with_places = places.resolve_address_places(
        addresses, _read_keyed_places(spark, data_dir), lexicon
    )
    with_street = terms.add_street_terms(with_places, lexicon).where(
        "street_text IS NOT NULL"
    )
    return with_street.selectExpr(
        _ADDRESS_EXPR, "street_text", "sort_array(street_terms) AS terms"
    )


@compact_scratch()
def street_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phonetic street matches for each address within its ZIP codes, falling back to their postal areas."""
    requests, gazetteer = _prepare_search_inputs(spark, data_dir)
    candidates = streets.street_candidates(requests, gazetteer.street_lookup)
    return candidates.selectExpr(
        _ADDRESS_EXPR,
        *_FEATURE_COLUMNS,
        "city",
        "state",
        "widened",
        "street_distance",
        "city_distance"
    )


@compact_scratch()
def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best street candidates for each address, scored on spelling, state and ZIP code, including ties."""
    requests, gazetteer = _prepare_search_inputs(spark, data_dir)
    requests = _use_request_number_as_key(requests)
    candidates = streets.street_candidates(
        requests, gazetteer.street_lookup, only_closest="true", named=True
    )
    return scoring.best_streets(candidates).selectExpr(
        "name AS address",
        *_FEATURE_COLUMNS,
        "city",
        "state",
        "street_points",
        "city_points",
        "field_points",
        "score"
    )


def range_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address ranges nearest to each address's house number on its best-matching streets."""
    requests, best, gazetteer = _search_best_streets(spark, data_dir, *_RANGE_LOOKUPS)
    # Rows for the same feature differ only by place, which is not in the output, so one row per feature is enough.
    matches = ranges.nearest_ranges(
        best.where("leads_feature"), gazetteer, names=requests
    )
    columns = [*RANGE_KEY, *_FEATURE_COLUMNS, "precision", "assigned"]
    return (
        matches.select(get_request_group_keys(matches, "name", *columns))
        .distinct()
        .selectExpr("name AS address", *columns)
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching edges for each address after scoring house number and side parity."""
    requests, best, gazetteer = _search_best_streets(spark, data_dir, *_RANGE_LOOKUPS)
    return _with_address_text(
        _find_best_range_matches(best, gazetteer), requests
    ).select("address", *ranges.MATCH_COLUMNS)


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score breakdown of each best-matching edge, showing where an address lost points."""
    requests, best, gazetteer = _search_best_streets(spark, data_dir, *_RANGE_LOOKUPS)
    matches = _with_address_text(_find_best_range_matches(best, gazetteer), requests)
    return matches.select("address", "tlid", "street", *ranges.POINT_COLUMNS, "score")


def house_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the location of the middle house number of each address range."""
    parsed_ranges = conversion.parse_house_ranges(
        read_table(spark, data_dir, "street_ranges")
    )
    midpoints = (
        parsed_ranges.selectExpr("tlid", "side", "(fromhn + tohn) div 2 AS number")
        .dropna()
        .distinct()
    )
    houses = midpoints.join(
        lookups.build_numbered_sides(parsed_ranges, packed_edges(spark, data_dir)),
        ["tlid", "side"],
    )
    return interpolate_house_locations(houses, "number").select(
        "tlid", "side", "number", "fraction", "lon", "lat"
    )


def geocode_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each address as a street address, regardless of its type, and return the best matches including ties."""
    requests, best, gazetteer = _search_best_streets(
        spark, data_dir, *_RANGE_LOOKUPS, "side_lookup"
    )
    house_results = results.build_house_results(
        _find_best_range_matches(best, gazetteer), gazetteer.side_lookup, Placement()
    )
    return _with_address_text(house_results, requests).select(
        "address", *house_results.drop("request").columns
    )


def geocode_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each address to the centroid of its ZIP code or city."""
    return results.place_results(
        _build_search_requests(spark, data_dir)
    ).withColumnRenamed("request", "address")


def geocode_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode addresses of the form 'A and B' to the intersection of the two streets."""
    requests, gazetteer = _prepare_search_inputs(
        spark, data_dir, "corner_lookup", only_corners=True
    )
    candidates = materialize(
        streets.street_candidates(requests, gazetteer.street_lookup), "streets"
    )
    return results.build_corner_results(
        candidates, gazetteer.corner_lookup
    ).withColumnRenamed("request", "address")


def _read_keyed_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.add_city_phonetic_key(read_table(spark, data_dir, "places"))


def _build_search_requests(
    spark: SparkSession, data_dir: str, only_corners: bool = False
) -> DataFrame:
    lexicon = load_lexicon(spark, data_dir)
    text_requests = read_address_requests(spark, data_dir)
    addresses = places.parse_text_requests(
        (
            text_requests.where(is_intersection_address("cleaned"))
            if only_corners
            else text_requests
        ),
        lexicon,
    )
    requests = places.search_requests(
        addresses, _read_keyed_places(spark, data_dir), lexicon
    )
    return requests.where("is_corner") if only_corners else requests


def _prepare_search_inputs(
    spark: SparkSession, data_dir: str, *needed: str, only_corners: bool = False
) -> tuple[DataFrame, Gazetteer]:
    """Return the search requests and the gazetteer, preparing the lookup tables named in ``needed`` concurrently."""
    gazetteer = build_unpersisted_gazetteer(spark, data_dir)
    requests, _ = run_concurrently(
        spark,
        lambda: _build_search_requests(spark, data_dir, only_corners),
        lambda: gazetteer.prepare(*needed),
    )
    return requests, gazetteer


@compact_scratch()
def _search_best_streets(
    spark: SparkSession, data_dir: str, *needed: str
) -> SearchContext:
    requests, gazetteer = _prepare_search_inputs(spark, data_dir, *needed)
    requests = _use_request_number_as_key(requests)
    candidates = streets.street_candidates(
        requests, gazetteer.street_lookup, only_closest="true"
    )
    return SearchContext(
        requests, materialize(scoring.best_streets(candidates), "streets"), gazetteer
    )


def _use_request_number_as_key(requests: DataFrame) -> DataFrame:
    return with_columns(requests, name="request", request="request_no")


def _find_best_range_matches(best: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    return ranges.best_matches(ranges.nearest_ranges(best, gazetteer))


def _with_address_text(rows: DataFrame, requests: DataFrame) -> DataFrame:
    return join_request_names(
        rows, requests, estimate_sort_partitions(requests)
    ).withColumnRenamed("name", "address")
