"""Test that id range partitions stay ordered and balanced when one id, or null, accounts for half the rows."""

from collections import Counter

import pytest

from curbline.llm.id_ranges import TEXT_CHECKSUM, IdRanges
from tests.llm.corpora import make_skewed_rows, documents, stream_order, collect_tuples


@pytest.mark.parametrize("hot_id", [None, 0, 777, -(2**63), 2**63 - 1])
def test_hot_id_is_split_across_ordered_partitions(spark, hot_id):
    rows = make_skewed_rows(hot_id, 2000)
    docs_df = documents(spark, rows)
    ranges = IdRanges.of(docs_df, total_bytes=0, at_least=10)
    partitioned_rows = collect_tuples(
        ranges.partition(docs_df, "part", TEXT_CHECKSUM).selectExpr(
            "doc_id", "text", "spark_partition_id()"
        )
    )
    partition_ids = [
        partition_id for *_, partition_id in sorted(partitioned_rows, key=stream_order)
    ]
    assert len(partition_ids) == len(rows) and partition_ids == sorted(partition_ids)
    assert max(Counter(partition_ids).values()) <= 2.2 * len(rows) / len(ranges)
