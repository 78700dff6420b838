"""Test Hamming nearest-neighbour search against a brute-force reference."""

import random

import pyarrow.parquet as pq
import pytest

from curbline.llm.hamming_search import find_nearest_codes, sign_code
from curbline.llm.queries import hamming_neighbours
from tests.llm.corpora import collect_tuples

_SCHEMA = "id long, code array<long>"


def _brute_force_nearest(rows, queries, k):
    def pack_valid_codes(records):
        return {
            (n, sum(w % 2**64 << 64 * i for i, w in enumerate(code)))
            for n, code in records
            if None not in (n, code)
        }

    return sorted(
        (query_id, rank, neighbour_id, distance)
        for query_id, query_code in pack_valid_codes(queries)
        for rank, (distance, neighbour_id) in enumerate(
            sorted(
                ((query_code ^ c).bit_count(), n) for n, c in pack_valid_codes(rows)
            )[:k],
            1,
        )
    )


def _run_search(spark, rows, queries, k, **options):
    dfs = (
        spark.createDataFrame(records, _SCHEMA).selectExpr(
            "*", "1 AS cell", "2 AS best"
        )
        for records in (rows, queries)
    )
    return sorted(collect_tuples(find_nearest_codes(*dfs, k, **options)))


def test_search_is_exact_with_many_cells_skew_and_duplicate_codes(
    spark, without_broadcasts
):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(8)]
    noise_masks = (
        rng.getrandbits(63) & rng.getrandbits(63) & rng.getrandbits(63)
        for _ in range(500)
    )
    codes = [rng.choice(centres) ^ mask for mask in noise_masks]
    codes += (
        [centres[0]] * 300
        + [centres[1] ^ rng.getrandbits(20) for _ in range(300)]
        + [0, -1]
    )
    rows = [(row_id, [code]) for row_id, code in enumerate(codes)]
    queries = rows[::20] + rows[-2:]
    assert _run_search(spark, rows, queries, 5, cell_rows=64) == _brute_force_nearest(
        rows, queries, 5
    )


def test_handles_nulls_duplicates_unequal_lengths_and_fewer_rows_than_k(spark):
    rows = [
        (1, [0, 0]),
        (1, [0, 0]),
        (2, [-1, -1]),
        (3, [7]),
        (4, None),
        (None, [0, 0]),
        (5, []),
    ]
    queries = [(1, [0]), (1, [0]), (9, None), (None, [1])]
    assert _run_search(spark, rows, queries, 10) == [
        (1, 1, 1, 0),
        (1, 2, 5, 0),
        (1, 3, 3, 3),
        (1, 4, 2, 128),
    ]


@pytest.mark.parametrize("rows, queries", [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_input_returns_no_rows(spark, rows, queries):
    assert _run_search(spark, rows, queries, 3) == []


def test_sign_code_sets_bits_for_positive_components(spark):
    vectors = [[1.0, -1.0, 0.0, 2.0], [float("nan"), None, 1.0], [1.0] * 65, [], None]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "v array<float>"
    )
    assert collect_tuples(vectors_df.select(sign_code("v"))) == [
        ([0b1001],),
        ([1],),
        ([-1, 1],),
        (None,),
        (None,),
    ]


def test_query_matches_brute_force_on_sample_sign_codes(spark, sample_dir):
    vectors = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], [sum((x > 0) << bit for bit, x in enumerate(row["embedding"]))])
        for row in vectors
    ]
    expected = _brute_force_nearest(rows, [row for row in rows if row[0] % 20 == 0], 10)
    assert sorted(collect_tuples(hamming_neighbours(spark, sample_dir))) == expected
