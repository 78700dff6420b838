"""Brute-force address parsing, one address at a time."""

import re
import unicodedata
from functools import cache

from tests.brute_force import words
from tests.brute_force.tables import Row, min_row_per_key, table

ABBREVIATION_KINDS = "direction qualifier prefix suffix"


@cache
def terms_of(data_dir, kinds):
    """Map each lexicon term of the given kinds to its standard form, longest terms first."""
    rows = sorted(table(data_dir, "lexicon"), key=lambda row: -len(row.term))
    return {row.term: row.standard for row in rows if row.kind in kinds.split()}


def clean_address(address):
    return re.sub(
        " +", " ", re.sub("[^A-Za-z0-9 ,'&@/-]", "", address.strip(" \t\n\r\v\f"))
    ).lower()


def is_empty(address):
    return all(
        c in "\t\n\v\f\r\x85" or unicodedata.category(c)[0] == "Z"
        for c in address or ""
    )


def find_leading_term(text, terms):
    return next(
        (
            t
            for t in terms
            if text.startswith(t) and not text[len(t) : len(t) + 1].isalnum()
        ),
        "",
    )


def find_trailing_term(text, terms):
    return next(
        (
            t
            for t in terms
            if text.endswith(t) and not text.removesuffix(t)[-1:].isalnum()
        ),
        "",
    )


@cache
def rewrite(data_dir, text, kinds):
    terms = terms_of(data_dir, kinds)
    result = ""
    i = 0
    while i < len(text):
        term = "" if text[i - 1 : i].isalnum() else find_leading_term(text[i:], terms)
        result += terms[term] if term else text[i]
        i += len(term) or 1
    return result


def expand_variants(data_dir, texts):
    texts = set(texts)
    for kinds in ("name", ABBREVIATION_KINDS):
        texts |= {rewrite(data_dir, text, kinds) for text in texts}
    return sorted(
        {variant for text in texts for variant in words.number_variants(text)}
    )


def runs(texts):
    token_lists = [[word for word in text.split(" ") if word] for text in texts]
    return {
        " ".join(tokens[i:j])
        for tokens in token_lists
        for j in range(len(tokens) + 1)
        for i in range(j)
    }


def shortest(texts):
    return min(texts, key=lambda text: (len(text), text), default=None)


def _strip_suffix(text, suffix):
    return (
        text.rstrip(" ").removesuffix(suffix).rstrip(" ").removesuffix(",").rstrip(" ")
        if suffix
        else text
    )


def _split_house_number(text):
    match = re.match(r"(\d+\W|[a-z]+)?(\d+)([a-z]?)\b", text, re.ASCII)
    if not match:
        return Row(prenum="", number="", sufnum="", rest=text.strip(" "))
    rest = text[match.end() :].lstrip(" ").removeprefix(",").strip(" ")
    return Row(
        prenum=match[1] and match[1].strip(),
        number=match[2],
        sufnum=match[3],
        rest=rest,
    )


def _extract_street_strings(text):
    return [
        match.strip()
        for match in re.findall(r"(?:\b(?:\d+\w*|[a-z'-]+)\s*)+", text, re.ASCII)
    ]


def _with_city_terms(data_dir, parsed, city_texts):
    ngrams = runs(city_texts)
    return Row(
        parsed,
        city_text=shortest(city_texts),
        terms=sorted(ngrams - set(terms_of(data_dir, ABBREVIATION_KINDS)) or ngrams),
    )


@cache
def flags(data_dir, cleaned):
    word_starts = [i for i in range(len(cleaned)) if not cleaned[i - 1 : i].isalnum()]
    return Row(
        po_box=bool(re.search(r"\bp*(ost)*[o0]*(ffice)*b[o0]x\b", cleaned)),
        intersection=any(f" {word} " in cleaned for word in ("at", "and", "@", "&")),
        institutional=any(
            find_leading_term(cleaned[i:], terms_of(data_dir, "institution"))
            for i in word_starts
        ),
        non_address_text=not any(map(str.isalnum, cleaned))
        or cleaned.strip() in terms_of(data_dir, "placeholder"),
    )


@cache
def parse(data_dir, address):
    cleaned = clean_address(address)
    zip_code = re.search(r"(\d{5}(-\d{4})?)?$", cleaned.rstrip(" "))[0]
    text = _strip_suffix(cleaned, zip_code)
    states = terms_of(data_dir, "state")
    state_text = find_trailing_term(text.rstrip(" "), states)
    parsed = _split_house_number(_strip_suffix(text, state_text))
    state_name = [state_text] if len(state_text) > 2 else []
    city = [
        match.strip() for match in re.findall(r"(?:\b[a-z'-]+\s*)+", parsed.rest)[-1:]
    ]
    parsed.update(
        flags(data_dir, cleaned),
        address=address,
        cleaned=cleaned,
        zip=zip_code[:5],
        state_text=state_text,
        state=states.get(state_text, "").upper(),
        variants=expand_variants(data_dir, _extract_street_strings(parsed.rest))
        or state_name,
    )
    return _with_city_terms(
        data_dir,
        parsed,
        city + [rewrite(data_dir, text, "name") for text in city] + state_name,
    )


def get_parsed_addresses(data_dir):
    return [
        parse(data_dir, address)
        for address in {row.address for row in table(data_dir, "addresses")} - {None}
    ]


def get_parsed_forms(data_dir):
    order_by = "prenum house_number sufnum street city region_name postal_code plus4"
    for form in min_row_per_key(
        table(data_dir, "known_locations"), "location_id", order_by
    ):
        street = words.ascii_lower(form.street or "")
        city = words.ascii_lower(form.city or "")
        region = form.region_name or ""
        provided_fields = form.only(
            "prenum sufnum", number=form.house_number, rest=street
        )
        parsed = (
            _split_house_number(street)
            if form.house_number is None
            else provided_fields
        )
        parsed.update(
            flags(data_dir, ""),
            location_id=form.location_id,
            address=None,
            cleaned="",
            variants=expand_variants(data_dir, _extract_street_strings(parsed.rest)),
            city=city,
            state=(
                region
                if len(region) <= 2
                else terms_of(data_dir, "state").get(region.lower(), "").upper()
            ),
            zip=form.postal_code or "",
            plus4="" if form.postal_code is None else form.plus4,
        )
        yield _with_city_terms(data_dir, parsed, [city])


def address_parse(data_dir):
    columns = "address cleaned zip state_text state prenum number sufnum rest"
    return [parsed.only(columns) for parsed in get_parsed_addresses(data_dir)]


def address_flags(data_dir):
    for row in table(data_dir, "addresses"):
        yield Row(
            flags(data_dir, clean_address(row.address or "")),
            row_id=row.row_id,
            is_empty=is_empty(row.address),
        )


def street_variants(data_dir):
    return [
        parsed.only("address variants") for parsed in get_parsed_addresses(data_dir)
    ]


def city_terms(data_dir):
    return [
        parsed.only("address city_text terms")
        for parsed in get_parsed_addresses(data_dir)
    ]


def structured_address_parse(data_dir):
    columns = "location_id prenum number sufnum variants city state zip plus4"
    return [parsed.only(columns) for parsed in get_parsed_forms(data_dir)]
