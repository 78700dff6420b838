"""Tests for the batch jobs that process address files. All addresses are synthetic."""

import csv
import random
from pathlib import Path

import pytest

from curbline.batch import files, status
from curbline.batch.cache import ResultCache
from curbline.plans import batch as queries
from curbline.sources.address_files import AddressFiles
from curbline.sources.tables import read_table
from tests import odd_tables
from tests.brute_force import batch as expected
from tests.brute_force.geocoding import first_result
from tests.comparison import assert_same_rows
from tests.odd_tables import BASE_ADDRESS


@pytest.fixture
def addresses(spark, odd_dir):
    return read_table(spark, odd_dir, "addresses")


def read_csv_rows(output_dir):
    rows = []
    for path in sorted(Path(output_dir).glob("**/part-*.csv")):
        with path.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_threshold_determines_precise_matches(odd_dir, geocoder, addresses):
    classified_df = files.geocode_rows(
        addresses.selectExpr("*", "'theirs' AS Score"), geocoder, threshold=0.8
    )
    assert_same_rows(
        classified_df,
        [
            row | {"input_Score": "theirs"}
            for row in expected.batch_geocode_threshold(odd_dir, 0.8)
        ],
    )


def test_percentages_round_half_to_even(spark):
    classified_df = spark.createDataFrame(
        [("po_box", 1), ("institutional", 3), ("geocoded", 1996)],
        "geocode_result string, n long",
    )
    summary_df = files.summarise_outcomes(classified_df, weight="n")
    assert {row.label for row in summary_df.collect()} == {
        "1 (0.0)",
        "3 (0.2)",
        "1996 (99.8)",
    }
    assert (
        files.log_outcome_summary(summary_df)
        == "geocoded 1996 of 2000 addresses (99.8%)"
    )


def test_row_numbers_are_stable_across_partition_sizes(spark, tmp_path):
    for name, row_numbers in (
        ("a.csv", range(1, 1501)),
        ("a.csv 2", range(1501, 2001)),
    ):
        (tmp_path / name).write_text(
            "n,address\n" + "".join(f"{n},{n} Mill St\n" for n in row_numbers)
        )
    session = spark.newSession()
    for max_partition_bytes, skip_rows in ((3000, 0), (7000, 650)):
        session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        chunks = dict(
            status.split_into_chunks(
                AddressFiles(session, tmp_path).indexed(), skip_rows, 900
            )
        )
        assert [n for row_numbers in chunks for n in row_numbers] == list(
            range(skip_rows + 1, 2001)
        )
        assert all(
            sorted(int(row.fields.n) for row in df.collect()) == list(row_range)
            for row_range, df in chunks.items()
        )


def test_malformed_row_gets_error_status(geocoder, tmp_path):
    (tmp_path / "in.csv").write_text(
        f'the.id,address\n1,"{BASE_ADDRESS}"\n2,"{BASE_ADDRESS}",surplus\n3, \n4,nowhere\n'
    )
    output_dir = status.geocode_in_chunks(f"{tmp_path}/in.csv", tmp_path, geocoder)
    assert sorted(
        (row["the.id"], row["status"], row["rating"])
        for row in read_csv_rows(output_dir)
    ) == [
        ("1", "success", "0"),
        ("2", "error", ""),
        ("3", "empty", ""),
        ("4", "no_results", ""),
    ]


def test_cache_geocodes_each_distinct_address_once(
    odd_dir, geocoder, addresses, tmp_path, monkeypatch
):
    geocoded_texts = []
    original_first_results = geocoder.first_results

    def spy_first_results(texts_df):
        geocoded_texts.extend(row.cleaned for row in texts_df.collect())
        return original_first_results(texts_df)

    monkeypatch.setattr(geocoder, "first_results", spy_first_results)
    for batch_df in (
        addresses.where("file_name = 'batch 5.csv'"),
        addresses,
        addresses,
    ):
        ResultCache(geocoder, tmp_path).refresh(batch_df)

    assert sorted(geocoded_texts) == sorted(expected.count_cleaned_addresses(odd_dir))
    expected_rows = [
        first_result(odd_dir, row.address) | {"row_id": row.row_id}
        for row in addresses.collect()
    ]
    assert_same_rows(ResultCache(geocoder, tmp_path).look_up(addresses), expected_rows)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = {
        (row.all_sites, row.site_code): row
        for row in queries.approx_distinct_addresses(spark, data_dir).collect()
    }
    exact_counts = expected.distinct_texts_by_site(data_dir)
    assert estimates.keys() == exact_counts.keys()
    for key, (n_rows, n_distinct) in exact_counts.items():
        assert estimates[key].n_rows == n_rows
        assert estimates[key].approx_distinct == pytest.approx(
            n_distinct, rel=0.05, abs=2
        )


def test_finds_frequent_addresses_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    texts = [f"{n} Rare Rd" for n in range(40_000)] + [
        f"{n} Busy St" for n in range(10, 200, 5) for _ in range(n)
    ]
    texts += ["", "??"] * 60 + [None] * 500
    odd_tables.write_table(
        tmp_path,
        "addresses",
        [{"address": t} for t in random.Random(7).sample(texts, len(texts))],
    )
    counts = expected.count_cleaned_addresses(tmp_path)
    total = counts.total()
    frequent_rows = queries.frequent_addresses(spark, tmp_path).collect()
    assert {text for text, n in counts.items() if n >= 0.002 * total} <= {
        row.cleaned for row in frequent_rows
    }
    for row in frequent_rows:
        assert row.n_total == total and counts[row.cleaned] >= 0.001 * total
        assert abs(row.approx_rows - counts[row.cleaned]) <= 0.001 * total
