"""Resolve the candidate places of each address and build its search request.

Every DataFrame in this module identifies an address by a ``request`` column of any type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.expressions import replace, struct
from curbline.functions.lexicon import Lexicon
from curbline.functions.phonetic import phonetic_keys
from curbline.functions.text import leading_number, shortest_text
from curbline.geocoding import parsing, terms
from curbline.operators.frames import window_clause, aggregate_by, with_columns
from curbline.operators.lookups import look_up, anti_join_ids
from curbline.operators.scratch import compact_scratch, materialize
from curbline.operators.sizing import (
    fits_broadcast,
    repartition_by_keys,
    repartition_by_range,
)

# ``city_field`` is null for free text, where the city is part of ``rest``.
_PARSED_COLUMNS = [
    "request",
    "cleaned",
    "prenum",
    "number",
    "state",
    "state_text",
    "zip",
    "rest",
    "city_field",
]

# Sort key for geographic locality: read backwards from its five-digit ZIP, an address goes from coarse to fine.
_REVERSED_ADDRESS_EXPR = f"reverse({replace('cleaned', '-[0-9]{4}$')})"

_PLACE_STRUCT = struct(
    zip="zip",
    city="city",
    state="state",
    fips_county="fips_county",
    priority="priority",
    lat="double(lat)",
    lon="double(lon)",
)


def parse_text_requests(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Parse one ``cleaned`` text per ``request`` for searching."""
    partitioned = repartition_by_range(
        with_columns(texts, cleaned="coalesce(cleaned, '')"),
        _REVERSED_ADDRESS_EXPR,
        "request",
    )
    parsed = parsing.parse_text(partitioned, lexicon)
    return with_columns(parsed, city_field="string(NULL)").select(*_PARSED_COLUMNS)


def parse_form_requests(forms: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Parse one row of form fields per ``request`` for searching. ``cleaned`` is set to an empty string."""
    parsed = parsing.parse_fields(repartition_by_keys(forms, "request"), lexicon)
    return with_columns(parsed, cleaned="''", city_field="city").select(
        *_PARSED_COLUMNS
    )


def find_place_candidates(
    addresses: DataFrame, place: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Join each address to every ``place`` in its ZIP, falling back to a phonetic match on the city."""
    by_zip = look_up(
        addresses,
        place.selectExpr("zip", f"{_PLACE_STRUCT} AS in_zip"),
        ["zip"],
        "left",
    )
    with_phonetic_keys = by_zip.selectExpr(
        "*",
        f"explode_outer(IF(in_zip IS NULL, {_city_phonetic_keys(lexicon)}, NULL)) AS city_phone",
    )
    by_city = look_up(
        with_phonetic_keys,
        place.selectExpr("city_phone", f"{_PLACE_STRUCT} AS alike"),
        ["city_phone"],
        "left",
    )
    return by_city.where(
        "in_zip IS NOT NULL OR alike IS NOT NULL AND state IN ('', alike.state)"
    ).selectExpr(
        *_PARSED_COLUMNS,
        "coalesce(in_zip, alike) AS place",
        "IF(in_zip IS NULL, 'city', 'zip') AS found_by",
    )


def _city_strings(lexicon: Lexicon) -> str:
    return f"IF(city_field IS NULL, {terms.city_strings(lexicon)}, array(city_field))"


def _city_phonetic_keys(lexicon: Lexicon) -> str:
    return phonetic_keys(
        terms.city_terms(_city_strings(lexicon), lexicon, only_for_keys=True)
    )


def resolve_address_places(
    addresses: DataFrame, place: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Return one row per address that has candidate ``places``, with its street ``variants`` and ``city_forms``.

    Free text has no delimiter between street and city, so the candidate city spellings determine where to split.
    Form fields are already separate and are not split.
    """
    # Including the partitioning expression in the grouping keys avoids another shuffle.
    if fits_broadcast(place):
        candidates = with_columns(
            find_place_candidates(addresses, place, lexicon),
            ending=_REVERSED_ADDRESS_EXPR,
        )
        grouped = aggregate_by(
            candidates, [*_PARSED_COLUMNS, "ending"], places="collect_list(place)"
        )
    else:
        grouped = _join_large_place_table(
            with_columns(addresses, ending=_REVERSED_ADDRESS_EXPR)
            .distinct()
            .select(_PARSED_COLUMNS),
            place,
            lexicon,
        )
    cities_expr = "transform(array_distinct(places.city), city -> lower(city))"
    return with_columns(
        grouped.select(*_PARSED_COLUMNS, "places"),
        variants=terms.street_variants(lexicon),
        city_forms=f"IF(city_field IS NULL, {terms.expand_spellings(cities_expr, lexicon)}, array())",
    )


@compact_scratch()
def _join_large_place_table(
    addresses: DataFrame, place: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Like :func:`find_place_candidates` for a table too large to broadcast, collecting the matches into ``places``.

    Only a surrogate ID and a join key are shuffled for the join. Matches are returned as arrays, so the address text
    is shuffled once, regardless of how many places and phonetic keys it has.
    """

    def look_up_places(key: str, probe_df: DataFrame, stored: bool) -> DataFrame:
        matches = look_up(
            probe_df,
            place.selectExpr(key, f"{_PLACE_STRUCT} AS place"),
            [key],
            bundle="found",
            stored=stored,
        )
        return with_columns(matches, found="found.place").drop(key)

    with_ids = materialize(
        with_columns(addresses, address_no="monotonically_increasing_id()"), "addresses"
    )
    by_zip = look_up_places("zip", with_ids.select("address_no", "zip"), stored=True)
    unmatched = anti_join_ids(with_ids, by_zip, "address_no")
    city_keys = unmatched.selectExpr(
        "address_no", "state", f"explode({_city_phonetic_keys(lexicon)}) AS city_phone"
    )
    in_state_expr = "filter(found, place -> state IN ('', place.state))"
    by_city = look_up_places("city_phone", city_keys, stored=False).selectExpr(
        "address_no", f"{in_state_expr} AS found"
    )
    combined = with_ids.unionByName(
        by_zip.unionByName(by_city.where("size(found) > 0")), allowMissingColumns=True
    )
    places_expr = f"flatten(collect_list(found) {window_clause(['address_no'])})"
    return with_columns(
        repartition_by_range(combined, "address_no"), places=places_expr
    ).where("found IS NULL AND size(places) > 0")


@compact_scratch()
def search_requests(
    addresses: DataFrame, place: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Materialize all the fields needed for matching, so that each address text is processed only once.

    Within a partition, ``request_no`` increases in order of ZIP, street and house number.
    """
    query_struct = struct(
        prenum="prenum",
        number=leading_number("number"),
        has_number="number != ''",
        state="state",
        zip="zip",
    )
    is_corner = f"({parsing.is_intersection_address('cleaned')} AND size(variants) > 0 AND number = '')"
    resolved = terms.add_street_terms(
        resolve_address_places(addresses, place, lexicon), lexicon, only_for_keys=True
    )
    requests = resolved.selectExpr(
        "request",
        "cleaned",
        f"{query_struct} AS asked",
        f"{shortest_text(_city_strings(lexicon))} AS city_text",
        "places",
        "street_text",
        f"{phonetic_keys('street_terms')} AS street_phones",
        "size(variants) > 0 AND street_text IS NULL AS is_only_city",
        f"{is_corner} AS is_corner",
        f"{parsing.is_po_box('cleaned')} AND zip != '' AND NOT {is_corner} AS is_po_box",
    )
    sorted_requests = requests.sortWithinPartitions(
        F.array_min("places.zip"), "asked.zip", "street_text", "asked.number"
    )
    return materialize(
        with_columns(sorted_requests, request_no="monotonically_increasing_id()"),
        "requests",
    )
