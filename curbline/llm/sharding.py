"""Split a table into contiguous, size-balanced shards using global prefix sums and only built-in Spark functions.

The table is range-partitioned by ``doc_id``, with skewed ids split further by text checksum. A row's byte offset is
the total of all earlier partitions plus a running sum within its own, so no task needs more than one partition.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame

from curbline.llm.id_ranges import TEXT_CHECKSUM, IdRanges, long_array_sql
from curbline.llm.selection import unique_column_name
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.scratch import materialize

ROW_OVERHEAD = 8


def assign_shards(
    docs: DataFrame, n_shards: int, row_overhead: int = ROW_OVERHEAD
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and ``slot``, a consecutive zero-based index within the shard.

    The size is the UTF-8 byte length of ``text`` (0 if null) plus ``row_overhead``. Rows are ordered by ``doc_id``,
    nulls first, then by the text's CRC-32; duplicate rows each get their own slot. The total byte range is split
    evenly and each row is assigned by its midpoint, so a shard is within one row's size of its target and may be
    empty next to a very long text. Existing columns with these three names are overwritten and all others pass
    through. Empty input gives empty output. The texts are shuffled once.
    """
    if n_shards < 1 or row_overhead < 1:
        raise ValueError("n_shards and row_overhead must be at least 1")
    part_col = unique_column_name(docs, "part")
    tie_col = unique_column_name(docs, "tie")
    sized_docs = with_columns(
        docs,
        size=f"coalesce(octet_length(text), 0) + {row_overhead}L",
        **{tie_col: TEXT_CHECKSUM},
    )
    sizes = materialize(sized_docs.select("doc_id", tie_col, "size"), "sizes")
    total_bytes = sizes.selectExpr("sum(size)").first()[0] or 1
    ranges = IdRanges.of(sizes, total_bytes)
    totals = aggregate_by(
        with_columns(sizes, part=ranges.number(tie_col)),
        ["part"],
        n_bytes="sum(size)",
        n_rows="count(*)",
    )
    totals = totals.collect()
    byte_offsets = _prefix_sums_sql(
        {row.part: row.n_bytes for row in totals}, len(ranges)
    )
    row_offsets = _prefix_sums_sql(
        {row.part: row.n_rows for row in totals}, len(ranges)
    )

    def add_shard_and_slot(df: DataFrame, order_by: str) -> DataFrame:
        window = f"OVER (PARTITION BY {part_col} ORDER BY doc_id, {tie_col}, {order_by} ROWS UNBOUNDED PRECEDING)"
        doubled_midpoint = (
            f"2 * ({byte_offsets}[{part_col}] + sum(size) {window}) - size"
        )
        return with_columns(
            ranges.partition(df, part_col, tie_col),
            shard=f"CAST(CAST({doubled_midpoint} AS decimal(20)) * {n_shards} DIV {2 * total_bytes} AS int)",
            slot=f"{row_offsets}[{part_col}] + count(*) {window} - 1",
        ).drop(part_col, tie_col)

    shard_counts = dict(
        add_shard_and_slot(sizes, "size").groupBy("shard").count().collect()
    )
    return with_columns(
        add_shard_and_slot(sized_docs, "size, text"),
        slot=f"slot - {_prefix_sums_sql(shard_counts, n_shards)}[shard]",
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, row_overhead: int = ROW_OVERHEAD
) -> DataFrame:
    """Write the output of :func:`assign_shards` in slot order to new ``path/shard=N`` partitions and read it back."""
    sharded = assign_shards(docs, n_shards, row_overhead)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _prefix_sums_sql(totals: Mapping[int, int], count: int) -> str:
    """Build a SQL array of the exclusive prefix sums of ``totals`` for indices 0 to ``count - 1``."""
    return long_array_sql(
        accumulate((totals.get(index, 0) for index in range(count - 1)), initial=0)
    )
