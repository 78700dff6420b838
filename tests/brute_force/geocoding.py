"""Reference geocoder that dispatches each address to intersection, street or place matching."""

import re
from functools import cache

from tests.brute_force import matching, parsing
from tests.brute_force.gazetteer import PartialDataDir, staged_counties
from tests.brute_force.tables import Row, group_by, nulls_first, table

RESULT_COLUMNS = "street street1 street2 zip city state fips_county prenum number lat lon precision score"
NO_RESULT = Row().only(RESULT_COLUMNS)


def dispatch(search, canonical=False):
    def canonicalize_places(rows):
        if not canonical:
            return rows
        return [
            Row(
                row,
                city=place.city,
                state=place.state,
                fips_county=place.fips_county or "",
            )
            for row in rows
            for place in search.index.primary.get(row.zip, [])
        ]

    is_place_only = search.asked.po_box and search.asked.zip and not search.is_corner
    street_matches = [] if is_place_only else search.corners or search.houses
    rows = (
        canonicalize_places(street_matches)
        if street_matches
        else search.place_results(canonicalize_places)
    )
    return sorted(
        (row.only(RESULT_COLUMNS) for row in rows), key=nulls_first(RESULT_COLUMNS)
    )


@cache
def first_result(data_dir, address):
    return (
        address is not None
        and dispatch(matching.search(data_dir, address))
        or [NO_RESULT]
    )[0]


def geocode_dispatch(data_dir, canonical=False):
    for parsed in parsing.get_parsed_addresses(data_dir):
        for result_no, row in enumerate(
            dispatch(matching.search(data_dir, parsed.address), canonical), start=1
        ):
            yield Row(row, address=parsed.address, result_no=result_no)


def geocode_canonical(data_dir):
    return geocode_dispatch(data_dir, canonical=True)


def geocode_structured(data_dir):
    for form in parsing.get_parsed_forms(data_dir):
        first = (dispatch(matching.Search(data_dir, form)) or [NO_RESULT])[0]
        yield first.only(
            RESULT_COLUMNS.replace(" street1 street2", ""), location_id=form.location_id
        )


def geojson_export(data_dir):
    for parsed in parsing.get_parsed_addresses(data_dir):
        text = re.sub(
            r"\s+(and|at)\s+", " ", parsed.address, flags=re.ASCII | re.IGNORECASE
        )
        rows = dispatch(matching.search(data_dir, text))
        first = (rows or [NO_RESULT])[0]
        radius = first.precision and (50 if first.precision == "range" else 200)
        yield parsed.only(
            "address",
            n_features=len(rows),
            first_lon=first.lon,
            first_lat=first.lat,
            radius=radius,
        )


def gazetteer_update_regeocode(data_dir):
    n_counties = len(staged_counties(data_dir))
    for address, rows in group_by(table(data_dir, "addresses"), "address").items():
        if address is not None:
            old, new = (
                first_result(PartialDataDir(data_dir, n), address)
                for n in (n_counties // 2, n_counties)
            )
            old_point, new_point = (
                None not in (point := result.values_of("lat lon")) and point
                for result in (old, new)
            )
            change = (
                ("same" if old_point == new_point else "moved" if new_point else "lost")
                if old_point
                else "gained" if new_point else "unlocated"
            )
            before = {
                f"old_{name}": old[name]
                for name in ("lat", "lon", "score", "precision")
            }
            after = new.only("street city state zip lat lon score precision")
            yield Row(before | after, address=address, n_rows=len(rows), change=change)
