"""Tests for scalar functions, using known examples and random input checked against brute-force references."""

import random

import pytest

from curbline.functions import geohash, lines, phonetic, text
from curbline.functions.expressions import literal
from curbline.functions.lexicon import Lexicon
from curbline.functions.number_words import number_variants
from curbline.functions.registry import register_sql_functions
from curbline.functions.spelling import spelling_distance, spelling_edits
from tests.brute_force import geometry, words


def evaluate(spark, expression, values):
    rows = (
        spark.createDataFrame([(value,) for value in values], "given string")
        .selectExpr(expression)
        .collect()
    )
    return [row[0] for row in rows]


def random_texts(tokens, count, max_tokens):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_literal_round_trips_special_characters(spark):
    special_chars = 'it\'s \\d "x" \n ${path} %_ é'
    assert evaluate(spark, literal(special_chars), [""]) == [special_chars]


def test_metaphone_examples(spark):
    expected_keys = {
        "widget": "WJT",
        "Knight": "NFT",
        "Wright": "RFT",
        "Schooner": "SKNR",
        "Thumb": "0MB",
        "Xylem": "SLM",
        "Foxes": "FKES",
        "Y": "Y",
        "1/2 Mile 3": "12",
        "Route 66": "RT66",
        "?": "",
        None: None,
    }
    assert evaluate(spark, phonetic.metaphone("given"), expected_keys) == list(
        expected_keys.values()
    )


def test_phonetic_keys_match_reference_on_random_words(spark):
    names = random_texts(
        [*"abcdefghijklmnopqrstuvwxyz", *"cghwyxs19 -ñ_A", "gh", "ned", "ia", "sch"],
        20_000,
        7,
    )
    assert evaluate(spark, phonetic.metaphone("given"), names) == [
        words.metaphone(name) for name in names
    ]
    assert evaluate(spark, phonetic.rule_based_place_key("given"), names) == [
        words.place_key(name) for name in names
    ]
    assert evaluate(spark, phonetic.rule_based_key("given", True), names) == [
        words.rule_key(name, True) for name in names
    ]


def test_number_variants_match_reference_on_random_texts(spark):
    tokens = [
        "0",
        "1",
        "21",
        "st",
        "th",
        "first",
        "eighth",
        "one",
        "nineteen",
        "twenty",
        " ",
        " ",
        "-",
        "_",
        "é",
        "\n",
    ]
    names = (
        random_texts(tokens, 5000, 7)
        + [str(number) for number in range(101)]
        + ["9" * 30]
    )
    variants = evaluate(spark, f"sort_array({number_variants('given')})", names)
    assert variants == [words.number_variants(name) for name in names]
    assert words.number_variants("21st rd") == [
        "21 rd",
        "twenty-first rd",
        "twenty-one rd",
    ]


def test_spelling_distance_examples(spark):
    cases = {
        ("ca", "abc"): (3, 1.0),
        ("Mill", "MLIL"): (1, 0.25),
        ("é", "e"): (2, 1.0),
        ("", "ab"): (2, 1.0),
        ("", ""): (0, None),
        (None, "a"): (None, None),
        ("a" * 255 + "x", "a" * 255 + "yz"): (0, 0.0),
    }
    pairs_df = spark.createDataFrame(list(cases), "a string, b string")
    assert pairs_df.select(
        spelling_edits("a", "b"), spelling_distance("a", "b")
    ).collect() == list(cases.values())


def test_spelling_edits_match_reference_on_random_pairs(spark):
    texts = random_texts("abAcé ", 3000, 20)
    pairs = list(zip(texts, reversed(texts)))
    edits = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(spelling_edits("a", "b"))
        .collect()
    )
    assert [row[0] for row in edits] == [words.edits(*pair) for pair in pairs]


def test_house_number_helpers(spark):
    numbers = ["120", "3-07", "12A", "", "12\n", "9" * 18, "9" * 19]
    assert evaluate(spark, text.trailing_number("given"), numbers) == [
        120,
        7,
        None,
        None,
        None,
        10**18 - 1,
        None,
    ]
    assert evaluate(spark, text.leading_number("given"), numbers) == [
        120,
        3,
        12,
        0,
        12,
        10**18 - 1,
        0,
    ]
    assert evaluate(spark, text.nondigit_prefix("given"), numbers) == [
        "",
        "3-",
        "12A",
        "",
        "12\n",
        "",
        "",
    ]


def test_lexicon_rewrite_applies_longest_match_in_single_pass(spark):
    lexicon = Lexicon(
        [
            ("suffix", "ring", "rg"),
            ("suffix", "ring road", "road"),
            ("suffix", "road", "rd"),
        ]
    )
    inputs = ["ring road", "ring roads", "spring-road", "road2"]
    assert evaluate(spark, lexicon.rewrite("given", "suffix"), inputs) == [
        "road",
        "rg roads",
        "spring-rd",
        "road2",
    ]
    assert evaluate(spark, lexicon.rewrite("given", "prefix"), inputs) == inputs


@pytest.mark.parametrize("chars", [0, 7, 20])
def test_geohash_matches_reference_on_and_off_cell_boundaries(spark, chars):
    rng = random.Random(3)
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(500)]
    points += [
        (180 * x / 8, 90 * y / 8) for x in range(-8, 9) for y in range(-8, 9)
    ] + [(1e-300, -1e-300)]
    rows = (
        spark.createDataFrame(points, "x double, y double")
        .selectExpr(geohash.geohash("x", "y", chars))
        .collect()
    )
    assert [row[0] for row in rows] == [
        geometry.geohash(x, y, chars) for x, y in points
    ]
    assert geometry.geohash(10.40744, 57.64911, 11) == "u4pruydqqvj"


def test_registered_sql_functions(spark):
    register_sql_functions(spark)
    line = "array(named_struct('x', -1.0000019D, 'y', 2.5D))"
    row = spark.sql(
        f"""SELECT metaphone('Schooner'), metaphone('Schooner', 2), metaphone('Schooner', -1), metaphone(NULL),
            place_key('2 Mills'), spelling_distance('mill', 'mlil'), digit_suffix('N12'), nondigit_prefix('N12'),
            pack_line({line}), unpack_line(pack_line({line}))[0].x * {lines.MICRODEGREES_PER_DEGREE}"""
    ).first()
    assert list(row) == [
        "SKNR",
        "SK",
        "SKNR",
        None,
        "2",
        0.25,
        "12",
        "N",
        [-1000001, 2500000],
        pytest.approx(-1000001),
    ]
