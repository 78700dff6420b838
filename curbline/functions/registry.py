"""Registration of the geocoder's scalar functions for use in Spark SQL."""

from pyspark.sql import SparkSession

from curbline.functions import lines, phonetic, text
from curbline.functions.spelling import spelling_distance

_LINE_TYPE = "array<struct<x: double, y: double>>"
_MAX_STRING_LENGTH = 2**31 - 1


def register_sql_functions(spark: SparkSession) -> None:
    """Register the following temporary SQL functions in the session.

    ``metaphone(name[, key_length])``, ``place_key(city)``, ``spelling_distance(a, b)``,
    ``digit_suffix(text)``, ``nondigit_prefix(text)``, ``pack_line(line)`` and ``unpack_line(packed)``.
    A ``key_length`` of 0 or less disables truncation.
    """
    definitions = {
        "metaphone(name string, key_length int DEFAULT 0) RETURNS string": (
            f"left({phonetic.metaphone('name')}, IF(key_length <= 0, {_MAX_STRING_LENGTH}, key_length))"
        ),
        "place_key(city string) RETURNS string": phonetic.rule_based_place_key("city"),
        "digit_suffix(text string) RETURNS string": text.digit_suffix("text"),
        "nondigit_prefix(text string) RETURNS string": text.nondigit_prefix("text"),
        f"pack_line(line {_LINE_TYPE}) RETURNS array<int>": lines.pack_line("line"),
        f"unpack_line(packed array<int>) RETURNS {_LINE_TYPE}": lines.unpack_line(
            "packed"
        ),
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    spark.udf.register("spelling_distance", spelling_distance)
