"""Tests that reading CSV files in byte ranges matches a sequential read. All records are synthetic."""

import csv
import gzip
import io
import random

import pytest

from curbline.batch.files import geocode_files
from curbline.sources.address_files import AddressFiles, load_addresses, read_addresses
from tests.file_formats import create_files_df
from tests.odd_tables import BASE_ADDRESS

_VALUES = [
    None,
    "",
    " 007 ",
    '"',
    '""',
    'a "b", c',
    "back\\",
    "x\r\ny",
    "\n\n",
    '"\n9,"looks like, a record"\n',
    "確認",
]


def _quote_field(value):
    needs_quotes = value is not None and (not value or set(value) & set(',"\r\n'))
    return '"{}"'.format(value.replace('"', '""')) if needs_quotes else value or ""


def _to_csv_text(rows, line_terminator="\n"):
    return "".join(",".join(map(_quote_field, row)) + line_terminator for row in rows)


def _rows(count, seed=0):
    rng = random.Random(seed)
    return [
        (str(index), rng.choice(_VALUES), rng.choice(_VALUES)) for index in range(count)
    ]


def test_multiline_csv_with_unescaped_quotes_is_split_across_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    path = tmp_path / "in.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    values = ['"1 ""Mill"" St, 5"""', '6" pipe', '"two\nlines"', '"\r\n7,"'] * 500
    text = "id,address\r\n" + "".join(
        f"{index},{value}\r\n" for index, value in enumerate(values)
    )
    path.write_text(text, newline="")
    records_df = (
        AddressFiles(session, path)
        .indexed()
        .selectExpr("row_index", "fields", "spark_partition_id() AS task")
    )
    rows = sorted(records_df.collect())
    assert [(row.row_index, list(row.fields)) for row in rows] == [
        *enumerate(csv.reader(io.StringIO(text)), -1)
    ][1:]
    assert len({row.task for row in rows}) > 4


def test_each_file_in_directory_is_parsed_with_its_own_header(spark, tmp_path, caplog):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "_temporary" / "half.csv").write_text("address\nunfinished\n")
    (tmp_path / "_SUCCESS").write_text("{}")
    (tmp_path / "_b.csv").write_text("address,note,note,\n1 Mill St,x,y,z\n2 Mill St\n")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"Note,address\nw,3 Mill St\n"))
    df = read_addresses(spark, tmp_path)
    assert df.columns == ["address", "note", "note2", "_c3", "Note4"]
    assert sorted(df.collect()) == [
        ("1 Mill St", "x", "y", "z", None),
        ("2 Mill St", None, None, None, None),
        ("3 Mill St", None, None, None, "w"),
    ]
    assert (
        "left out 1 files of unfinished writes" in caplog.text
        and "1 records of" in caplog.text
    )
    assert read_addresses(spark, f"{tmp_path}/*.gz").collect() == [("w", "3 Mill St")]


def test_loaded_file_preserves_values_and_can_be_geocoded(spark, geocoder, tmp_path):
    rows = _rows(300) + [("300", None, BASE_ADDRESS)]
    (tmp_path / "in.csv").write_text(
        _to_csv_text([("row_index", "note", "address"), *rows, "abcd"]), newline=""
    )
    loaded_df = load_addresses(
        spark, tmp_path / "in.csv", tmp_path / "store", range_bytes=500
    )
    assert loaded_df.columns == [
        "row_index",
        "input_row_index",
        "note",
        "address",
        "_malformed",
    ]
    assert sorted(loaded_df.collect()) == [
        (n, *row, None) for n, row in enumerate(rows)
    ] + [(301, *"abc", list("abcd"))]
    geocoded_df = geocode_files(tmp_path / "store", f"{tmp_path}/out", geocoder)
    assert geocoded_df.where("lat IS NOT NULL").select(
        "row_index", "matched_street"
    ).collect() == [(300, "Larch Ave")]
