"""Compare each named query with its brute-force reference and, where available, its equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql.types import StructType

from curbline.plans.catalog import load_equivalent_sql, get_named_queries
from curbline.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows

QUERIES = get_named_queries()
REFERENCE_MODULES = {
    import_module(query.__module__.replace("curbline.plans", "tests.brute_force"))
    for query in QUERIES.values()
}
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
INPUT_DEPENDENT_SCHEMA_QUERIES = {"attribute_table_load"}


class QueryCase(NamedTuple):
    """A query name, the fixture that provides its input folder, and whether broadcast joins are enabled."""

    name: str
    tables: str = "odd_dir"
    broadcasts: bool = True

    def __str__(self):
        return f"{self.name}-{self.tables}" + (
            "" if self.broadcasts else "-no_broadcasts"
        )


SAMPLE_TABLE_QUERIES = """county_import geocode_dispatch address_duplicate_clusters nearest_street shape_neighbours
    attribute_table_load layer_folder_load polygon_shapefile_load route_shapefile_import run_output_load
    route_nearest_shapes polygon_perimeters_3d""".split()
NO_BROADCAST_QUERIES = "geocoded_area_counts nearest_street duplicate_geometries route_nearest_shapes".split()
SQL_CASES = [
    QueryCase(name, tables)
    for name in sorted(load_equivalent_sql())
    for tables in ("odd_dir", "sample_dir")
]


@pytest.fixture(scope="module")
def rows_of(spark, request):
    """Yield a function that returns the result rows of a query case.

    A single small query leaves most cores idle, so the selected cases run concurrently.
    """

    def run_query(case, data_dir):
        session = spark.newSession()
        if not case.broadcasts:
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        result_df = QUERIES[case.name](session, data_dir)
        if case.name not in INPUT_DEPENDENT_SCHEMA_QUERIES:
            assert (
                result_df.schema.simpleString()
                == StructType.fromDDL(EXPECTED_COLUMNS[case.name]).simpleString()
            )
        return result_df.toArrow().to_pylist()

    selected_cases = dict.fromkeys(
        item.callspec.params["run"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    futures = {
        case: pool.submit(run_query, case, request.getfixturevalue(case.tables))
        for case in selected_cases
    }
    yield lambda case: futures[case].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("run", SQL_CASES, ids=str)
def test_query_matches_equivalent_sql(rows_of, request, run):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                f"{request.getfixturevalue(run.tables)}/{table}.parquet"
            ).create_view(table)
        result = connection.sql(load_equivalent_sql()[run.name])
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(rows_of(run), expected)
