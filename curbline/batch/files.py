"""Batch geocoding job: read address files and write each row with its best match."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.batch.rows import make_room, with_matches
from curbline.functions.expressions import double, string_array
from curbline.functions.lexicon import Lexicon
from curbline.functions.text import clean_address
from curbline.geocoding.geocoder import Geocoder
from curbline.geocoding.parsing import warning_flag_exprs
from curbline.geocoding.results import PRECISIONS
from curbline.operators.frames import (
    sort_with_salt,
    aggregate_by,
    with_columns,
    with_columns_no_pushdown,
)
from curbline.operators.scratch import compact_scratch, short_lived_scratch
from curbline.sources.address_files import read_addresses
from curbline.sources.csv_files import read_csv, write_csv

logger = logging.getLogger(__name__)

# Possible ``geocode_result`` values when a threshold is set, in order of precedence.
OUTCOMES = [
    "po_box",
    "institutional",
    "non_address_text",
    "imprecise_geocode",
    "geocoded",
]

IS_STREET_LEVEL = "precision IN ('range', 'street')"


def is_geocodable(lexicon: Lexicon) -> str:
    """Return a SQL predicate that is true when the ``cleaned`` address triggers no warning flags."""
    return f"NOT ({' OR '.join(warning_flag_exprs('cleaned', lexicon).values())})"


def is_precise(threshold: float) -> str:
    """Return a SQL predicate that is true for street-level results scoring at least ``threshold``."""
    return f"{IS_STREET_LEVEL} AND score >= {double(threshold)}"


def geocode_rows(
    df: DataFrame,
    geocoder: Geocoder,
    threshold: float | None = None,
    worst_first: bool = False,
) -> DataFrame:
    """Add the best match to every row.

    Without a threshold, all addresses are geocoded and the warning flag columns are added. With one,
    flagged addresses are skipped, only street-level matches that meet the threshold keep their
    coordinates, and a ``geocode_result`` column with a value from :data:`OUTCOMES` is added.

    ``worst_first`` sorts by worst precision, then lowest score, with unmatched rows last.
    """
    flag_exprs = warning_flag_exprs("_cleaned", geocoder.lexicon)
    if threshold is None:
        matched_df = with_matches(make_room(df, flag_exprs), geocoder)
        output_exprs = flag_exprs
    else:
        matched_df = with_matches(
            make_room(df, ["geocode_result"]),
            geocoder,
            only_if=is_geocodable(geocoder.lexicon),
        )
        output_exprs = _classification_exprs(flag_exprs, is_precise(threshold))
    if worst_first:
        precision_rank = F.expr(
            f"array_position({string_array(PRECISIONS)}, precision)"
        )
        matched_df = sort_with_salt(
            matched_df, precision_rank.desc_nulls_last(), "score"
        )
    cleaned_df = with_columns_no_pushdown(matched_df, _cleaned=clean_address("address"))
    return with_columns(cleaned_df, **output_exprs).drop("_cleaned")


def _classification_exprs(
    flag_exprs: dict[str, str], precise_expr: str
) -> dict[str, str]:
    when_clauses = " ".join(
        f"WHEN {sql} THEN '{name}'" for name, sql in flag_exprs.items()
    )
    return {
        "geocode_result": f"CASE WHEN {precise_expr} THEN 'geocoded' {when_clauses} ELSE 'imprecise_geocode' END",
        "lat": f"IF({precise_expr}, lat, NULL)",
        "lon": f"IF({precise_expr}, lon, NULL)",
    }


@short_lived_scratch()
@compact_scratch()
def geocode_files(
    input_path: str,
    output_path: str,
    geocoder: Geocoder,
    threshold: float | None = None,
) -> DataFrame:
    """Geocode address files into a new CSV directory, worst matches first for review, and read the output back."""
    input_df = read_addresses(geocoder.spark, input_path)
    geocoded_df = geocode_rows(input_df, geocoder, threshold, worst_first=True)
    write_csv(geocoded_df, output_path)
    return read_csv(geocoder.spark, output_path, geocoded_df.schema)


def summarise_outcomes(classified_df: DataFrame, weight: str = "1") -> DataFrame:
    """Return the count, percentage and label per ``geocode_result``, weighting rows by the ``weight`` expression."""
    counts_df = aggregate_by(classified_df, ["geocode_result"], n=f"sum({weight})")
    totals_df = aggregate_by(
        counts_df,
        [],
        classes="collect_list(struct(geocode_result, n))",
        n_total="sum(n)",
    )
    # Dividing two integers represents .5 ties exactly, so rint correctly rounds half to even.
    percent_df = with_columns(
        totals_df.selectExpr("inline(classes)", "n_total"),
        percent="rint(1000 * n / n_total) / 10",
    )
    return percent_df.selectExpr(
        "geocode_result",
        f"int(array_position({string_array(OUTCOMES)}, geocode_result)) AS class_order",
        "n",
        "n_total",
        "percent",
        "format_string('%d (%.1f)', n, percent) AS label",
    )


def log_outcome_summary(summary_df: DataFrame) -> str:
    """Log and return a one-line message reporting how many rows were geocoded."""
    outcomes = {row.geocode_result: row for row in summary_df.take(len(OUTCOMES))}
    total = sum(row.n for row in outcomes.values())
    count, percent = (
        (outcomes["geocoded"].n, outcomes["geocoded"].percent)
        if "geocoded" in outcomes
        else (0, 0.0)
    )
    message = f"geocoded {count} of {total} addresses ({percent:.1f}%)"
    logger.info(message)
    return message
