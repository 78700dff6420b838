"""Semi-joins and anti-joins of wide rows against a key table that avoid shuffling most non-matching rows.

The keys are hashed into a broadcast bitmap of bounded size (a single-hash Bloom filter). Only rows whose bit is set
reach the exact join. If there are too many keys for the bitmap to be selective, all rows go to the exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinguishes rows even if their ids are null or duplicated, and sorts by doc_id with nulls last.
ROW_KEY = "named_struct('unnamed', doc_id IS NULL, 'doc_id', CAST(doc_id AS bigint), 'text_hash', xxhash64(text))"

_KEYS_PER_WORD = 4
_MOST_BITMAP_WORDS = 2**21


def filter_by_keys(df: DataFrame, key_expr: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key_expr`` is in the materialized single-column table ``keys``. Nulls never match."""
    return _join_on_keys(
        prefilter_by_keys(df, key_expr, keys), key_expr, keys, "left_semi"
    )


def exclude_by_keys(df: DataFrame, key_expr: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key_expr`` is not in ``keys``, the complement of :func:`filter_by_keys`."""
    if not (n_words := _bitmap_word_count(keys)):
        return _join_on_keys(df, key_expr, keys, "left_anti")
    candidates, unmatched = (
        _probe_bitmap(df, key_expr, keys, n_words, how)
        for how in ("left_semi", "left_anti")
    )
    return unmatched.union(_join_on_keys(candidates, key_expr, keys, "left_anti"))


def prefilter_by_keys(df: DataFrame, key_expr: str, keys: DataFrame) -> DataFrame:
    """Return the rows of :func:`filter_by_keys` plus possible false positives, without shuffling ``df``."""
    n_words = _bitmap_word_count(keys)
    return _probe_bitmap(df, key_expr, keys, n_words, "left_semi") if n_words else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _bitmap_word_count(keys: DataFrame) -> int | None:
    n_words = keys.count() // _KEYS_PER_WORD + 1
    return n_words if n_words <= _MOST_BITMAP_WORDS else None


def _probe_bitmap(
    df: DataFrame, key_expr: str, keys: DataFrame, n_words: int, how: str
) -> DataFrame:
    def word_index(expr: str) -> Column:
        return F.expr(f"pmod(shiftright(xxhash64({expr}), 6), {n_words})")

    def bit_mask(expr: str) -> Column:
        return F.expr(f"shiftleft(1L, CAST(xxhash64({expr}) & 63 AS int))")

    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bitmap = (
        keys.toDF("key")
        .groupBy(word_index("key").alias(word_col))
        .agg(F.bit_or(bit_mask("key")).alias(bits_col))
    )
    is_set = (word_index(key_expr) == F.col(word_col)) & (
        bit_mask(key_expr).bitwiseAND(F.col(bits_col)) != 0
    )
    return df.join(F.broadcast(bitmap), is_set, how)


def _join_on_keys(df: DataFrame, key_expr: str, keys: DataFrame, how: str) -> DataFrame:
    key_col = unique_column_name(df, "listed")
    return df.join(keys.toDF(key_col), F.expr(f"({key_expr}) = {key_col}"), how)
