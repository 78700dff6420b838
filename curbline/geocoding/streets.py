"""Find candidate streets for each search request by phonetic matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbline.functions.expressions import struct
from curbline.functions.spelling import spelling_distances
from curbline.gazetteer.areas import postal_area
from curbline.geocoding.series import (
    repartition_by_request,
    get_request_group_keys,
    join_request_names,
)
from curbline.operators.frames import with_columns, with_columns_no_pushdown
from curbline.operators.lookups import look_up, bloom_filter_rows, anti_join_ids
from curbline.operators.sizing import fits_broadcast, estimate_sort_partitions

_REQUEST_COLUMNS = ["request", "asked", "is_corner"]
_FEATURE_COLUMNS = ["fid", "area_no", "street", "paflag", "zip"]
_PLACE_COLUMNS = ["city", "state", "fips_county", "priority"]

# SQL for the postal areas to which a request's street search is limited.
SEARCH_AREAS_EXPR = (
    f"array_distinct(transform(places.zip, zip -> {postal_area('zip')}))"
)


def get_search_zips(requests: DataFrame) -> DataFrame:
    """Return the ``zip`` of every place in the requests that search for a street."""
    return requests.where("street_text IS NOT NULL").selectExpr(
        "explode(places.zip) AS zip"
    )


def street_candidates(
    requests: DataFrame,
    features: DataFrame,
    extra_join_keys: Sequence[str] = (),
    only_closest: str | None = None,
    named: bool = False,
) -> DataFrame:
    """Return one row per materialized request, phonetically matching feature and request place in that feature's ZIP.

    A request with no match in its places' ZIPs falls back to their postal areas; those rows are flagged ``widened``
    and have no place. Requests and features must also match on ``extra_join_keys``. For requests that satisfy the SQL
    predicate ``only_closest``, features are pruned if a closer spelling in the same bundle keeps them from scoring best.

    Each request enters the join with only its places in the matched ZIP, so the candidates need no separate shuffle.
    With ``only_closest``, they go through :func:`repartition_by_request` for scoring before the bundles are exploded.
    ``named`` triggers the same shuffle and uses it to add the request ``name``, which stays out of the street join.
    """
    street_requests = with_columns(
        requests.where("street_text IS NOT NULL"), only_closest=only_closest or "false"
    )
    features = features.select(*_FEATURE_COLUMNS, "street_phone", *extra_join_keys)

    def join_phonetic_matches(
        located_requests: DataFrame, location_expr: str, **location_columns: str
    ) -> DataFrame:
        probes = located_requests.selectExpr(
            "* EXCEPT (street_phones)", "explode(street_phones) AS street_phone"
        )
        probes = probes.selectExpr(
            "* EXCEPT (locations)", "explode(locations) AS location"
        )
        lookup = with_columns(features, location=location_expr)
        join_keys = ["street_phone", "location", *extra_join_keys]
        if fits_broadcast(lookup):
            return with_columns(
                look_up(probes, lookup, join_keys, bundle="features"),
                **location_columns,
            )
        return look_up(
            with_columns(
                bloom_filter_rows(probes, lookup, join_keys), **location_columns
            ),
            lookup,
            join_keys,
            bundle="features",
        )

    probe_columns = [
        *_REQUEST_COLUMNS,
        "street_text",
        "street_phones",
        "only_closest",
        *extra_join_keys,
    ]
    zip_requests = _add_city_distances(
        with_columns(street_requests, locations="array_distinct(places.zip)")
    )
    places_in_zip = "filter(places, place -> place.zip = location)"
    zip_matches = join_phonetic_matches(
        zip_requests.select(*probe_columns, "request_no", "places", "locations"),
        "zip",
        places=places_in_zip,
    )
    unmatched_requests = anti_join_ids(street_requests, zip_matches, "request_no")
    area_matches = join_phonetic_matches(
        unmatched_requests.selectExpr(
            *probe_columns, f"{SEARCH_AREAS_EXPR} AS locations"
        ),
        postal_area("zip"),
    )
    # Within a ZIP, scores differ only by spelling. Within an area, matching the requested ZIP also affects the score.
    matches = _add_street_distances(zip_matches, spared="false").unionByName(
        _add_street_distances(
            area_matches, spared="lower(feature.zip) = lower(asked.zip)"
        ),
        allowMissingColumns=True,
    )
    if named:
        matches = join_request_names(
            matches, requests, estimate_sort_partitions(requests)
        )
    elif only_closest:
        matches = repartition_by_request(matches, estimate_sort_partitions(requests))
    exploded = matches.selectExpr("*", "explode_outer(places) AS place")
    request_columns = get_request_group_keys(
        exploded, "asked", "is_corner", *(["name"] if named else [])
    )
    place_columns = (f"place.{name}" for name in (*_PLACE_COLUMNS, "city_distance"))
    candidates = exploded.selectExpr(
        *request_columns, "street_phone", "inline(features)", *place_columns
    )
    return with_columns(candidates, widened="city IS NULL")


def _add_street_distances(bundles: DataFrame, spared: str) -> DataFrame:
    """Give ``features`` their ``street_distance``, and where ``only_closest`` keep the closest and the ``spared``."""
    with_distances = bundles.withColumn(
        "distances", spelling_distances("street_text", "features.street")
    )
    feature_struct = struct(
        **{name: f"feature.{name}" for name in _FEATURE_COLUMNS},
        street_distance="distance",
    )
    pruned_features = f"""filter(zip_with(features, distances, (feature, distance) -> {feature_struct}),
        feature -> NOT only_closest OR coalesce(feature.street_distance <= closest, true) OR {spared})"""
    pruned = with_columns_no_pushdown(
        with_columns_no_pushdown(with_distances, closest="array_min(distances)"),
        kept=pruned_features,
    )
    return pruned.drop("features").withColumnRenamed("kept", "features")


def _add_city_distances(requests: DataFrame) -> DataFrame:
    """Add ``city_distance`` to each element of a request's ``places``."""
    with_distances = requests.withColumn(
        "distances", spelling_distances("city_text", "places.city")
    )
    place_struct = struct(
        **{name: f"place.{name}" for name in ("zip", *_PLACE_COLUMNS)},
        city_distance="distance",
    )
    return with_columns(
        with_distances,
        places=f"zip_with(places, distances, (place, distance) -> {place_struct})",
    )
