"""Test queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from curbline.llm import queries
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "name",
    [
        "hamming_neighbours",
        "near_duplicate_groups",
        "balanced_shards",
        "url_verdicts",
        "hard_negatives",
    ],
)
def test_query_matches_equivalent_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        result = conn.sql(queries.equivalent_sql(name))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir).select(*expected[0]), expected
    )
