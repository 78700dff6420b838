"""Export geocoding results as JSON documents, one per address."""

from pyspark.sql import DataFrame

from curbline.functions.expressions import replace, struct
from curbline.functions.text import clean_address
from curbline.geocoding.geocoder import Geocoder, deduplicate_addresses
from curbline.geocoding.results import RESULT_COLUMNS
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.lookups import with_join_hint, split_by_bloom_filter
from curbline.operators.scratch import compact_scratch, materialize

# Map display radius for a house within its range, and for any other match.
_HOUSE_RADIUS = 50
_OTHER_RADIUS = 200

# Map searches treat 'and' and 'at' as whitespace rather than as an intersection.
_INTERSECTION_SEPARATOR_PATTERN = r"(?i)\s+(?:and|at)\s+"


def _collect_result_arrays(results: DataFrame, key: str) -> DataFrame:
    """Collect materialized results into an ordered array per key.

    A key has multiple results only when they tie for the best score, so most rows need no shuffle.
    """
    tied_results, single_results = split_by_bloom_filter(
        results, results.where("result_no > 1"), [key]
    )
    result_struct = f"struct({', '.join(RESULT_COLUMNS)})"
    grouped = aggregate_by(
        tied_results,
        [key],
        results=f"sort_array(collect_list(struct(result_no, {result_struct} AS result))).result",
    )
    return grouped.union(single_results.selectExpr(key, f"array({result_struct})"))


def write_result_arrays(results: DataFrame, path: str) -> None:
    """Write materialized geocoding results as JSON Lines, each with an ``address`` and its ``results`` array."""
    _collect_result_arrays(results, "address").write.json(path)


@compact_scratch()
def feature_collections(rows: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Return one ``geojson`` feature collection per distinct ``address``, with its map center and radius."""
    addresses = deduplicate_addresses(rows).select("request")
    texts = with_columns(
        addresses,
        cleaned=clean_address(replace("request", _INTERSECTION_SEPARATOR_PATTERN, " ")),
    )
    results = materialize(geocoder.all_results(texts), "results")
    unmatched = addresses.join(
        with_join_hint(results.select("request")), "request", "left_anti"
    )
    address_results = _collect_result_arrays(results, "request").unionByName(
        unmatched, allowMissingColumns=True
    )
    feature_struct = struct(
        type="'Feature'",
        geometry=struct(type="'Point'", coordinates="array(result.lon, result.lat)"),
        properties=struct(
            **{
                name: f"result.{name}"
                for name in RESULT_COLUMNS
                if name not in ("lon", "lat")
            }
        ),
    )
    features_expr = f"coalesce(transform(results, result -> {feature_struct}), array())"
    collection_struct = struct(
        type="'FeatureCollection'", address="request", features=features_expr
    )
    return address_results.selectExpr(
        "request AS address",
        f"to_json({collection_struct}, map('ignoreNullFields', 'true')) AS geojson",
        "coalesce(array_size(results), 0) AS n_features",
        "results[0].lon AS first_lon",
        "results[0].lat AS first_lat",
        f"""CASE WHEN results[0].precision = 'range' THEN {_HOUSE_RADIUS}
            WHEN results IS NOT NULL THEN {_OTHER_RADIUS} END AS radius""",
    )


def write_feature_collections(collections: DataFrame, path: str) -> None:
    """Write the output of :func:`feature_collections` as UTF-8 JSON Lines."""
    collections.select("geojson").write.text(path)
