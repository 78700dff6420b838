"""Profile address files without shuffling the address strings."""

from math import ceil

from pyspark.sql import DataFrame

from curbline.functions.expressions import double
from curbline.functions.lexicon import Lexicon
from curbline.functions.text import clean_address, is_blank
from curbline.geocoding.parsing import is_intersection_address, warning_flag_exprs
from curbline.operators.frames import aggregate_by, with_columns

# HyperLogLog sketches with 2 ** 14 buckets have a standard error of 0.8 percent.
_SKETCH_LG_CONFIG_K = 14

# Counters per potentially frequent address. With m counters, the sketch error is at most 3.5 / m of the row count.
_COUNTERS_PER_TEXT = 20


def flag_addresses(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``is_empty``, ``intersection`` and the warning flags to every row. Flags are never null."""
    cleaned_df = with_columns(df, _cleaned=clean_address("coalesce(address, '')"))
    return with_columns(
        cleaned_df,
        is_empty=is_blank("address"),
        intersection=is_intersection_address("_cleaned"),
        **warning_flag_exprs("_cleaned", lexicon),
    ).drop("_cleaned")


def estimate_distinct_texts_by_site(df: DataFrame) -> DataFrame:
    """Estimate the number of distinct cleaned addresses per ``site_code``, plus an ``all_sites`` total row."""
    # Hash the addresses first because the sketch ignores empty strings.
    sketch_expr = (
        f"hll_sketch_agg(xxhash64({clean_address('address')}), {_SKETCH_LG_CONFIG_K})"
    )
    sites_df = aggregate_by(
        df.where("address IS NOT NULL"),
        ["site_code"],
        n_rows="count(*)",
        sketch=sketch_expr,
    )
    total_df = aggregate_by(
        sites_df, [], n_rows="coalesce(sum(n_rows), 0)", sketch="hll_union_agg(sketch)"
    )
    combined_df = with_columns(sites_df, all_sites="false").unionByName(
        with_columns(total_df, all_sites="true"), allowMissingColumns=True
    )
    return combined_df.selectExpr(
        "all_sites",
        "site_code",
        "n_rows",
        "hll_sketch_estimate(sketch) AS approx_distinct",
    )


def find_frequent_texts(df: DataFrame, min_share: float) -> DataFrame:
    """Find the cleaned addresses that make up at least ``min_share`` of the non-null addresses, in a single scan.

    Counts come from a frequent-items sketch whose error is below a quarter of ``min_share``, so
    addresses with as little as half that share may also be returned.
    """
    sketch_expr = f"approx_top_k({clean_address('address')}, {ceil(2 / min_share)}, {ceil(_COUNTERS_PER_TEXT / min_share)})"
    top_k_df = aggregate_by(
        df.where("address IS NOT NULL"), [], top=sketch_expr, n_total="count(*)"
    )
    counts_df = top_k_df.selectExpr("inline(top) AS (cleaned, approx_rows)", "n_total")
    return counts_df.where(f"approx_rows >= {double(0.75 * min_share)} * n_total")
