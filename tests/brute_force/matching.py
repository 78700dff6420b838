"""Brute-force geocoding that matches one address at a time against all candidate places, streets and ranges."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property
from itertools import accumulate, pairwise

from tests.brute_force import gazetteer, parsing
from tests.brute_force.gazetteer import FEATURE_COLUMNS
from tests.brute_force.tables import (
    Row,
    distinct,
    group_by,
    min_row_per_key,
    nulls_first,
    table,
)
from tests.brute_force.words import ascii_lower, phonetic_key, spelling_distance

RANGE_COLUMNS = "tlid side fromhn tohn prenum range_zip"
SCORE_COLUMNS = "street_points city_points field_points"
MATCH_COLUMNS = (
    "street zip city state fips_county assigned tlid side prenum precision score"
)


@cache
def indexes(data_dir):
    gazetteer_data = gazetteer.whole(data_dir)
    places = [
        Row(place, phone=phonetic_key(place.city))
        for place in table(data_dir, "places")
    ]
    features = [
        Row(zip(FEATURE_COLUMNS.split(), key), tlids=tlids)
        for key, tlids in gazetteer_data.features.items()
    ]
    return Row(
        by_zip=group_by(places, "zip"),
        by_sound=group_by(places, "phone"),
        features=group_by(features, "street_phone"),
        ranges=group_by(
            distinct(
                [Row(row, range_zip=row.zip) for row in gazetteer_data.ranges],
                RANGE_COLUMNS,
            ),
            "tlid",
        ),
        corners=group_by(gazetteer.street_intersections(data_dir), "zip"),
        primary=group_by(gazetteer.primary_places(data_dir), "zip"),
    )


def round_half_up(value, decimals):
    return float(Decimal(repr(value)).quantize(Decimal(10) ** -decimals, ROUND_HALF_UP))


def scaled_segment_vectors(line):
    return [
        ((b[0] - a[0]) * math.cos(math.radians((a[1] + b[1]) / 2)), b[1] - a[1])
        for a, b in pairwise(line)
    ]


def interpolate_house_point(data_dir, tlid, side, number):
    extent = gazetteer.extents(data_dir)[tlid, side]
    line = gazetteer.whole(data_dir).lines[tlid]
    low, high = sorted([extent.first_number or 0, extent.last_number or 0])
    fraction = (
        0.0
        if number <= low
        else 1.0 if number >= high else (number - low) / (high - low)
    )
    line = line[::-1] if extent.flipped else line
    vectors = scaled_segment_vectors(line)
    lengths = [math.sqrt(dx * dx + dy * dy) for dx, dy in vectors]
    cumulative_lengths = list(accumulate(lengths, initial=0.0))
    if fraction in (0, 1) or cumulative_lengths[-1] == 0:
        point = complex(*line[0 if fraction == 0 else -1])
    else:
        target = fraction * cumulative_lengths[-1]
        i = next(
            i
            for i in range(len(vectors))
            if cumulative_lengths[i + 1] >= target * (1 - 1e-15)
        )
        heading = complex(*vectors[i]) / lengths[i]
        rotation = -1j if (side == "R") != extent.flipped else 1j
        point = complex(*line[i]) + heading * (
            target - cumulative_lengths[i] + 0.000075 * rotation
        )
    return Row(
        fraction=fraction,
        lon=round_half_up(point.real, 6),
        lat=round_half_up(point.imag, 6),
    )


def best(rows):
    max_score = max((row.score for row in rows), default=0)
    return [row for row in rows if max_score - row.score <= 1e-9]


def format_result(row, text_columns, other_columns):
    text_values = {name: row[name] or "" for name in text_columns.split()}
    return row.only(
        f"{other_columns} lat lon precision",
        score=round_half_up(row.score, 3),
        **text_values,
    )


class Search:
    """The matching pipeline for one parsed address, with each step cached as a property."""

    def __init__(self, data_dir, parsed):
        self.data_dir = data_dir
        self.asked = parsed
        self.index = indexes(data_dir)
        digits = re.match("[0-9]*", parsed.number)[0]
        self.number = int(digits) if 0 < len(digits) <= 18 else 0
        self.is_corner = bool(
            parsed.intersection and parsed.variants and not parsed.number
        )

    def scored(self, row, extra_points=0):
        field_points = sum(
            (row.get(f) or "").lower() == (self.asked[f] or "").lower()
            for f in ("prenum", "state", "zip")
        )
        street_points = 3.0 * (1 - (row.get("street_distance") or 0))
        city_points = 1.0 - (row.city_distance or 0)
        score = (street_points + city_points + field_points + extra_points) / (
            10.25 if self.asked.number else 7
        )
        return Row(
            row,
            street_points=street_points,
            city_points=city_points,
            field_points=field_points,
            score=score,
        )

    @cached_property
    def places(self):
        parsed = self.asked
        phonetic_matches = [
            p
            for key in set(map(phonetic_key, parsed.terms))
            for p in self.index.by_sound.get(key, [])
        ]
        places = self.index.by_zip.get(parsed.zip) or [
            place for place in phonetic_matches if parsed.state in ("", place.state)
        ]
        found_by = "zip" if parsed.zip in self.index.by_zip else "city"
        return [
            Row(
                p,
                found_by=found_by,
                city_distance=spelling_distance(parsed.city_text, p.city),
            )
            for p in places
        ]

    @cached_property
    def street_terms(self):
        cities = [
            ascii_lower(place.city)
            for place in self.places
            if self.asked.address is not None
        ]
        city_variants = sorted(
            parsing.expand_variants(self.data_dir, cities), key=len, reverse=True
        )
        streets = {
            text.removesuffix(parsing.find_trailing_term(text, city_variants)).strip(
                " "
            )
            for text in self.asked.variants
        } - {""}
        if not self.places or not streets:
            return []
        directions, prefixes, suffixes = (
            parsing.terms_of(self.data_dir, k)
            for k in ("direction", "prefix", "suffix")
        )

        def strip_affixes(ngram):
            for leading_terms, trailing_terms in (
                (directions, directions),
                (prefixes, suffixes),
            ):
                ngram = ngram.removeprefix(
                    parsing.find_leading_term(ngram, leading_terms)
                ).strip(" ")
                ngram = ngram.removesuffix(
                    parsing.find_trailing_term(ngram, trailing_terms)
                ).strip(" ")
            return ngram

        terms = set(map(strip_affixes, parsing.runs(streets))) - {""} or parsing.runs(
            streets
        )
        if terms <= set(
            parsing.terms_of(self.data_dir, parsing.ABBREVIATION_KINDS + " name")
        ):
            terms.add(self.asked.number)
        return [Row(street_text=parsing.shortest(streets), terms=sorted(terms))]

    @cached_property
    def candidates(self):
        if not self.street_terms:
            return []
        (street,), places_by_zip = self.street_terms, group_by(self.places, "zip")
        phonetic_matches = [
            f
            for key in set(map(phonetic_key, street.terms))
            for f in self.index.features.get(key, [])
        ]
        zip_matches = [
            feature for feature in phonetic_matches if feature.zip in places_by_zip
        ]
        zip3_matches = [
            f
            for f in phonetic_matches
            if f.zip
            and f.zip.startswith(tuple(zip_code[:3] for zip_code in places_by_zip))
        ]
        return [
            place.only(
                "city state fips_county priority city_distance",
                **feature,
                widened=not zip_matches,
                street_distance=spelling_distance(street.street_text, feature.street),
            )
            for feature in zip_matches or zip3_matches
            for place in places_by_zip.get(feature.zip, [Row()])
        ]

    @cached_property
    def best_streets(self):
        return best(
            [self.scored(row) for row in self.candidates if row.street is not None]
        )

    @cached_property
    def range_matches(self):
        number = self.number
        features = [
            rows[0] for rows in group_by(self.best_streets, FEATURE_COLUMNS).values()
        ]
        matches = [
            f.only(FEATURE_COLUMNS, **row)
            for f in features
            for t in f.tlids
            for row in self.index.ranges.get(t, [])
        ]
        if self.asked.prenum is not None:
            matches = [
                match for match in matches if match.prenum == self.asked.prenum
            ] or matches
        for match in matches:
            start, end = match.fromhn or 0, match.tohn or 0
            in_range = start <= number <= end or end <= number <= start
            match["gap"] = min(abs(start - number), abs(end - number))
            match["precision"] = "range" if in_range else "street"
            match["assigned"] = (
                number
                if in_range
                else (
                    match.fromhn
                    if abs(start - number) < abs(end - number)
                    else match.tohn
                )
            )
        return sorted(
            matches, key=nulls_first(f"gap {RANGE_COLUMNS} {FEATURE_COLUMNS}")
        )[: 4 * len(features)]

    def rescored(self, match):
        number = self.number
        assigned = match.assigned or 0
        proximity = (
            2
            if match.precision == "range"
            else 2 / abs(assigned - number) if assigned else 0
        )
        number_points = float(proximity if self.asked.number else 0)
        parity_points = 0.625 * sum(
            (end or 0) % 2 == number % 2
            for end in (match.fromhn, match.tohn)
            if number and assigned
        )
        return self.scored(
            Row(match, number_points=number_points, parity_points=parity_points),
            number_points + parity_points,
        )

    @cached_property
    def matches(self):
        ranges_by_feature, rows = group_by(self.range_matches, FEATURE_COLUMNS), []
        for street in self.best_streets:
            joined = [
                Row(street | match, zip=match.range_zip)
                for match in ranges_by_feature.get(
                    street.values_of(FEATURE_COLUMNS), []
                )
            ]
            rows += [self.rescored(row) for row in joined] or [street]
        rows = min_row_per_key(
            [row for row in best(rows) if "tlid" in row],
            "tlid",
            f"street_distance {MATCH_COLUMNS}",
        )
        return (
            rows
            if self.asked.number
            else min_row_per_key(rows, "street zip", f"street_distance {MATCH_COLUMNS}")
        )

    @cached_property
    def houses(self):
        results = []
        for match in self.matches:
            if line := gazetteer.whole(self.data_dir).lines.get(match.tlid):
                point = Row(lon=line[0][0], lat=line[0][1])
                if self.asked.number:
                    point = interpolate_house_point(
                        self.data_dir, match.tlid, match.side, match.assigned or 0
                    )
                house = Row(
                    match,
                    **point,
                    number="" if match.assigned is None else str(match.assigned),
                )
                results.append(
                    format_result(
                        house, "street zip city state fips_county prenum number", "tlid"
                    )
                )
        return results

    @cached_property
    def corners(self):
        streets = {
            row.values_of(FEATURE_COLUMNS): row
            for row in min_row_per_key(
                self.candidates, FEATURE_COLUMNS, "priority city"
            )
        }
        matches = []
        for zip_code in group_by(self.candidates if self.is_corner else [], "zip"):
            for intersection in self.index.corners.get(zip_code, []):
                a, b = (
                    streets.get(
                        (
                            intersection[f"street{n}"],
                            intersection[f"phone{n}"],
                            "P",
                            zip_code,
                        )
                    )
                    for n in (1, 2)
                )
                if a and b:
                    distance = (a.street_distance + b.street_distance) / 2
                    matches.append(
                        self.scored(
                            Row(
                                a | intersection,
                                street_distance=distance,
                                precision="intersection",
                            )
                        )
                    )
        top_matches = min_row_per_key(best(matches), "lon lat", "street1 street2 zip")
        return [
            format_result(row, "street1 street2 zip city state fips_county", "")
            for row in top_matches
        ]

    @cached_property
    def centres(self):
        return self.place_results(lambda rows: rows)

    def place_results(self, rename_places):
        text = (
            self.asked.city_text
            if self.asked.variants and not self.street_terms
            else self.asked.cleaned
        )
        rows = [
            Row(
                place,
                city_distance=spelling_distance(text, place.city),
                precision="zip" if place.zip == self.asked.zip else "city",
                **{
                    axis: None if place[axis] is None else float(place[axis])
                    for axis in ("lat", "lon")
                },
            )
            for place in self.places
        ]
        top_matches = min_row_per_key(
            rename_places(best([self.scored(row) for row in rows])),
            "city state",
            "zip lat lon",
        )
        return [
            format_result(row, "city state zip fips_county", "") for row in top_matches
        ]


@cache
def search(data_dir, address):
    return Search(data_dir, parsing.parse(data_dir, address))


def _make_step_query(step_name, columns):
    def query(data_dir):
        for parsed in parsing.get_parsed_addresses(data_dir):
            for row in getattr(search(data_dir, parsed.address), step_name):
                yield row.only(columns or " ".join(row), address=parsed.address)

    return query


place_candidates = _make_step_query(
    "places", "zip city state priority found_by city_distance"
)
street_terms = _make_step_query("street_terms", None)
street_candidates = _make_step_query(
    "candidates", f"{FEATURE_COLUMNS} city state widened street_distance city_distance"
)
candidate_scores = _make_step_query(
    "best_streets", f"{FEATURE_COLUMNS} city state {SCORE_COLUMNS} score"
)
range_matches = _make_step_query(
    "range_matches", f"{RANGE_COLUMNS} {FEATURE_COLUMNS} precision assigned"
)
best_matches = _make_step_query("matches", MATCH_COLUMNS)
score_components = _make_step_query(
    "matches", f"tlid street {SCORE_COLUMNS} number_points parity_points score"
)
geocode_address = _make_step_query("houses", None)
geocode_place = _make_step_query("centres", None)
geocode_intersection = _make_step_query("corners", None)


def house_points(data_dir):
    gazetteer_data = gazetteer.whole(data_dir)
    valid_ranges = [
        row
        for row in gazetteer_data.ranges
        if None not in (row.fromhn, row.tohn) and gazetteer_data.lines.get(row.tlid)
    ]
    for tlid, side, number in {
        (row.tlid, row.side, (row.fromhn + row.tohn) // 2) for row in valid_ranges
    }:
        yield Row(
            interpolate_house_point(data_dir, tlid, side, number),
            tlid=tlid,
            side=side,
            number=number,
        )
