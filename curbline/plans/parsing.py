"""Queries that expose the address parsing steps that run before any gazetteer lookup."""

from pyspark.sql import DataFrame, SparkSession

from curbline.batch.profile import flag_addresses
from curbline.functions.lexicon import Lexicon
from curbline.functions.text import shortest_text
from curbline.geocoding import parsing, terms
from curbline.operators.frames import with_columns
from curbline.operators.sizing import repartition_if_small
from curbline.plans.inputs import (
    read_address_requests,
    load_lexicon,
    read_structured_requests,
)
from curbline.sources.tables import read_table


def address_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each distinct address and extract its ZIP, state and house number."""
    parsed = _read_parsed_addresses(spark, data_dir, load_lexicon(spark, data_dir))
    return parsed.select(
        "address",
        "cleaned",
        "zip",
        "state_text",
        "state",
        "prenum",
        "number",
        "sufnum",
        "rest",
    )


def address_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows that are empty, PO boxes, intersections, institutions or placeholder text."""
    flagged = flag_addresses(
        read_table(spark, data_dir, "addresses"), load_lexicon(spark, data_dir)
    )
    return flagged.select(
        "row_id",
        "is_empty",
        "po_box",
        "intersection",
        "institutional",
        "non_address_text",
    )


def street_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abbreviated, spelled-out and number-word variants of each address's street text."""
    lexicon = load_lexicon(spark, data_dir)
    return _read_parsed_addresses(spark, data_dir, lexicon).selectExpr(
        "address", f"sort_array({terms.street_variants(lexicon)}) AS variants"
    )


def city_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city text of each address and the word spans used as place lookup keys."""
    lexicon = load_lexicon(spark, data_dir)
    return with_columns(
        _read_parsed_addresses(spark, data_dir, lexicon),
        strings=terms.city_strings(lexicon),
    ).selectExpr(
        "address",
        f"{shortest_text('strings')} AS city_text",
        f"sort_array({terms.city_terms('strings', lexicon)}) AS terms",
    )


def structured_address_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the structured fields of each known location into the same components as free-text addresses."""
    lexicon = load_lexicon(spark, data_dir)
    parsed = parsing.parse_fields(
        repartition_if_small(read_structured_requests(spark, data_dir), "request"),
        lexicon,
    )
    return with_columns(
        parsed,
        location_id="request",
        variants=f"sort_array({terms.street_variants(lexicon)})",
    ).select(
        "location_id",
        "prenum",
        "number",
        "sufnum",
        "variants",
        "city",
        "state",
        "zip",
        "plus4",
    )


def _read_parsed_addresses(
    spark: SparkSession, data_dir: str, lexicon: Lexicon
) -> DataFrame:
    requests = repartition_if_small(read_address_requests(spark, data_dir), "request")
    return parsing.parse_text(requests, lexicon).withColumnRenamed("request", "address")
