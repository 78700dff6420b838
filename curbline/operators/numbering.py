"""Global row numbers and running totals without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from curbline.operators.frames import window_clause, aggregate_by, with_columns
from curbline.operators.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its low bits.
_ROW_COUNTER_MASK = 2**33 - 1


def number_rows(
    frame: DataFrame, order_by: Sequence[str], output_column: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``. The ``order_by`` key must be unique."""
    sorted_df = _materialize_sorted_partitions(frame, order_by)
    numbered = with_columns(
        sorted_df,
        **{
            output_column: f"{first}L + {_partition_offset_sql(sorted_df, '1')} + _position"
        },
    )
    return numbered.drop("_slice", "_position")


def with_running_total(
    frame: DataFrame, order_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add the cumulative sum of an integer column, up to and including the current row."""
    sorted_df = _materialize_sorted_partitions(frame, order_by)
    partition_running_sum = (
        f"sum({value_column}) {window_clause(['_slice'], ['_position'])}"
    )
    with_total = with_columns(
        sorted_df,
        **{
            output_column: f"{_partition_offset_sql(sorted_df, value_column)} + {partition_running_sum}"
        },
    )
    return with_total.drop("_slice", "_position")


def _materialize_sorted_partitions(
    frame: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Sort globally, add each row's partition ID and position, and materialize the result so that they stay stable."""
    with_position = frame.orderBy(*order_by).selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        f"monotonically_increasing_id() & {_ROW_COUNTER_MASK} AS _position",
    )
    return materialize(with_position, "sorted")


def _partition_offset_sql(sorted_df: DataFrame, value_expr: str) -> str:
    """Return SQL for the sum of ``value_expr`` over preceding partitions, collecting one total per partition."""
    totals = dict(
        aggregate_by(sorted_df, ["_slice"], total=f"sum({value_expr})").collect()
    )
    offsets = accumulate(
        (
            totals.get(partition_id) or 0
            for partition_id in range(max(totals, default=0))
        ),
        initial=0,
    )
    return f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
