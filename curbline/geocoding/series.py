"""Partition rows by search request while keeping consecutive requests co-located.

Requests are numbered in ZIP, street and house order, so consecutive requests share most of their places, streets and
ranges. Shuffle files and scratch tables only compress these repeated values while the rows stay adjacent. Rows are
therefore partitioned by *series*, a block of consecutive request numbers, rather than by individual request.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.frames import window_clause, with_columns

# Small enough that a street with many addresses is still spread across many partitions.
REQUESTS_PER_SERIES = 64


def repartition_by_request(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition to co-locate the rows of each ``request``. Adds a ``series`` column if ``request`` is a bigint."""
    if dict(df.dtypes)["request"] != "bigint":
        return df.repartition(num_partitions, "request")
    series_expr = f"request DIV {REQUESTS_PER_SERIES}"
    return with_columns(
        df.repartition(num_partitions, F.expr(series_expr)), series=series_expr
    )


def get_request_group_keys(df: DataFrame, *extra_keys: str) -> list[str]:
    """Return keys that group by request and ``extra_keys`` without a shuffle after :func:`repartition_by_request`."""
    return [*(key for key in ("request", "series") if key in df.columns), *extra_keys]


def join_request_names(
    df: DataFrame, requests: DataFrame, num_partitions: int
) -> DataFrame:
    """Add each row's ``name`` from the materialized requests, partitioning with :func:`repartition_by_request`."""
    # Use a union and a window: a join would partition both sides by individual request.
    names = requests.selectExpr("request", "name", "true AS _is_name")
    unioned = repartition_by_request(
        df.unionByName(names, allowMissingColumns=True), num_partitions
    )
    with_names = with_columns(
        unioned,
        name=f"first(name, true) {window_clause(get_request_group_keys(unioned))}",
    )
    return with_names.where("_is_name IS NULL").drop("_is_name")
