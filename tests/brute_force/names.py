"""Brute-force implementations of the street and city name queries."""

from tests.brute_force import words
from tests.brute_force.tables import Row, distinct, group_by, table


def phonetic_keys(data_dir):
    names = {row.name for row in table(data_dir, "street_names")} - {None}
    return [Row(name=name, phone=words.phonetic_key(name)) for name in names]


def phonetic_rule_keys(data_dir):
    cities = {row.city for row in table(data_dir, "places")}
    return [
        Row(
            city=c,
            standard_key=words.rule_key(c),
            alternate_key=words.rule_key(c, True),
        )
        for c in cities
    ]


def street_alias_distance(data_dir):
    pairs = [
        Row(tlid=tlid, primary_name=primary.fullname, alias_name=alias.fullname)
        for tlid, names in group_by(table(data_dir, "street_names"), "tlid").items()
        for primary in names
        for alias in names
        if (primary.paflag, alias.paflag) == ("P", "A")
        and None not in (primary.fullname, alias.fullname)
    ]
    return [
        rows[0].only(
            "primary_name alias_name",
            n_edges=len(group_by(rows, "tlid")),
            edits=words.edits(*pair),
            distance=words.spelling_distance(*pair),
        )
        for pair, rows in group_by(pairs, "primary_name alias_name").items()
    ]


def sql_function_surface(data_dir):
    for row in distinct(table(data_dir, "street_names"), "fullname name"):
        phone = None if row.name is None else words.metaphone(row.name)
        prefix, digits = words.split_digits(row.fullname)
        distance = words.spelling_distance(row.name, row.fullname)
        yield Row(
            row,
            phone_full=phone,
            phone_3=phone and phone[:3],
            distance=distance,
            prefix=prefix,
            digits=digits,
        )


def number_word_variants(data_dir):
    names = {row.fullname for row in table(data_dir, "street_names")} - {None}
    return [
        Row(fullname=name, variants=words.number_variants(words.ascii_lower(name)))
        for name in names
    ]
