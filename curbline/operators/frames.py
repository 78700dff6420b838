"""DataFrame helpers for projection, aggregation and per-key row selection using SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.expressions import double, identifier, struct


def with_columns(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return frame.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_columns_no_pushdown(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream filters or joins.

    Predicate pushdown copies projected expressions into the filter. Producing the columns with a
    generator prevents this, because Spark cannot push such a filter through it.
    """
    return frame.selectExpr("*", f"inline(array({struct(**expressions)}))")


def aggregate_by(
    frame: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return frame.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def window_clause(keys: Sequence[str], order_by: Sequence[str] = ()) -> str:
    """Return the SQL ``OVER`` clause for the given partition keys and sort expressions."""
    order_clause = f" ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(keys)}{order_clause})"


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key. Spark drops lower-ranked rows within each task before the shuffle."""
    ranked = frame.selectExpr(
        "*", f"row_number() {window_clause(keys, order_by)} AS _rank"
    )
    return ranked.where("_rank = 1").drop("_rank")


def min_with_ties(
    frame: DataFrame, keys: Sequence[str], value_expr: str, tolerance: float
) -> DataFrame:
    """Return the rows whose value is within ``tolerance`` of the minimum for their key."""
    with_min = frame.selectExpr(
        "*", f"min({value_expr}) {window_clause(keys)} AS _least"
    )
    return with_min.where(f"({value_expr}) - _least <= {double(tolerance)}").drop(
        "_least"
    )


def row_hash_sql(frame: DataFrame) -> str:
    """Return SQL for a hash that distributes rows, including exact duplicates from different partitions.

    Unlike a random number or a row counter, it is deterministic across task retries.
    """
    hashable_columns = [
        name
        for name, sql_type in frame.dtypes
        if "map<" not in sql_type and "variant" not in sql_type
    ]
    return f"hash({', '.join(['spark_partition_id()', *map(identifier, hashable_columns)])})"


def sort_with_salt(frame: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort globally, breaking ties by row hash so that a skewed key is spread across many tasks."""
    return (
        with_columns(frame, _spread=row_hash_sql(frame))
        .orderBy(*order_by, "_spread")
        .drop("_spread")
    )
