"""Tests for the table store, CSV readers and county file ingestion."""

import pytest

from curbline.sources.address_files import read_addresses
from curbline.operators.sizing import stored_bytes
from curbline.sources.county_files import MISFIT_TABLE, PROBLEM_TABLE, CountyFileSets
from curbline.sources.store import TableStore
from curbline.sources.tables import read_checked_table, read_table
from curbline.sources.typed_csv import read_typed_csv
from tests import file_formats


def ids(df):
    return sorted(row.id for row in df.collect())


def test_writes_are_invisible_until_published(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace("numbers", spark.range(2))
    with pytest.raises(FileNotFoundError):
        TableStore(spark, tmp_path).read("numbers")
    store.publish()
    snapshot_df = TableStore(spark, tmp_path).read("numbers")
    store.append("numbers", spark.range(5, 6))
    assert ids(TableStore(spark, tmp_path).read("numbers")) == [0, 1]
    store.publish()
    assert ids(TableStore(spark, tmp_path).read("numbers")) == [0, 1, 5]
    assert ids(snapshot_df) == [0, 1]


def test_table_without_partitions_keeps_schema_and_has_zero_size(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    empty_df = spark.range(0).selectExpr("id", "array(struct(id)) AS `a.b`")
    store.replace_parts("numbers", empty_df, "id % 2", None)
    stored_df = store.read("numbers")
    assert (
        stored_df.dtypes == empty_df.dtypes
        and stored_df.isEmpty()
        and stored_bytes(stored_df) == 0
    )


def test_second_concurrent_writer_fails_to_publish(spark, tmp_path):
    first = TableStore(spark, tmp_path)
    second = TableStore(spark, tmp_path)
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.append("numbers", spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        store.append("numbers", spark.range(1).toDF("other"))


def test_read_checked_table_rejects_schema_mismatch(spark, tmp_path):
    spark.sql("SELECT 1 AS kind, 'a' AS term").write.parquet(
        f"{tmp_path}/lexicon.parquet"
    )
    with pytest.raises(
        ValueError,
        match="kind should be string but is int; standard should be string but is missing",
    ):
        read_checked_table(spark, tmp_path, "lexicon")


def test_read_addresses_requires_address_column(spark, tmp_path):
    (tmp_path / "in.csv").write_text("street\nMill St\n")
    with pytest.raises(ValueError, match="column called address"):
        read_addresses(spark, f"{tmp_path}/in.csv")


def test_read_typed_csv_resolves_columns_by_name_in_each_file(spark, tmp_path, caplog):
    (tmp_path / "_old").mkdir()
    (tmp_path / "a b+c.csv").write_text("other,Lat,id\nx,1.5,1\ny,NA,2\n")
    (tmp_path / "_old" / ".d.csv").write_text('id,LAT,lat\n3,"x\n9",2.5\n')
    df = read_typed_csv(spark, str(tmp_path), {"id": "int", "lat": "double"})
    assert sorted(df.collect()) == [(1, 1.5), (2, None), (3, 2.5)]
    assert "1 records of" in caplog.text
    with pytest.raises(ValueError, match="_old/.d.csv lacks the columns other"):
        read_typed_csv(spark, str(tmp_path), {"other": "string"})


def test_missing_and_unreadable_file_sets_are_reported(
    spark, odd_dir, tmp_path, caplog
):
    file_sets = CountyFileSets(
        read_table(spark, odd_dir, "landing_files"),
        counties=["02001", "77001", "99999"],
    )
    assert {
        (row.county, row.layer, row.problem.partition(":")[0])
        for row in file_sets.problems().collect()
    } == {
        ("02001", "addr", "missing"),
        ("02001", "featnames", "unreadable"),
        ("77001", "edges", "unreadable"),
        *(("99999", layer, "missing") for layer in ("edges", "featnames", "addr")),
    }
    file_sets.report_problems(TableStore(spark, tmp_path))
    assert "county 02001, layer addr: missing" in caplog.text


def test_county_files_use_given_encoding_and_keep_undeclared_attributes(spark):
    fields = [("TLID", "N", 5, 0), ("Name", "C", 9, 0), ("EXTRA", "C", 3, 0)]
    content = file_formats.build_dbase_file(
        fields, [(None, "Peña", "007")], encoding="utf-8"
    )
    files_df = spark.createDataFrame(
        [("tl_2020_01001_featnames.dbf", content)], "file_name string, content binary"
    )
    featnames_df = (
        CountyFileSets(files_df, encoding="utf-8")
        .rows("featnames")
        .select("tlid", "name", "paflag", "other_attributes")
    )
    assert featnames_df.collect() == [(None, "Peña", None, {"extra": "007"})]


def test_duplicate_county_and_multipart_edge_are_reported(spark):
    attributes = file_formats.build_dbase_file([("TLID", "N", 5, 0)], [(1,)])
    line = [(0, 0), (1, 1)]
    files = {}
    for stem, parts in (
        ("a/tl_2020_1_edges", [line]),
        ("b/tl_2020_1_edges", [line]),
        ("tl_2020_2_edges", [line] * 2),
    ):
        files |= file_formats.build_shapefile_set(
            stem, [file_formats.build_shape_record(parts)], attributes
        )
    file_sets = CountyFileSets(file_formats.create_files_df(spark, files), ["edges"])
    assert file_sets.rows("edges").select("county", "the_geom").collect() == [
        ("1", line)
    ]
    assert dict(file_sets.problems().select("set_path", "problem").collect()) == {
        "b/tl_2020_1_edges": "delivered twice",
        "tl_2020_2_edges": "unreadable: an edge has several lines",
    }


def test_all_unreadable_file_sets_are_written_to_problem_table(spark, tmp_path, caplog):
    files = {f"tl_2020_{number}_addr.zip": b"PK" for number in range(150)}
    store = TableStore(spark, tmp_path)
    CountyFileSets(
        file_formats.create_files_df(spark, files), ["addr"]
    ).report_problems(store)
    assert (
        store.read(PROBLEM_TABLE).count() == 150
        and "150 file sets were not loaded" in caplog.text
    )


def test_non_numeric_edge_id_is_nulled_and_raw_value_is_recorded(spark, tmp_path):
    content = file_formats.build_dbase_file([("TLID", "C", 5, 0)], [("7.0",), ("7b",)])
    store = TableStore(spark, tmp_path)
    file_sets = CountyFileSets(
        file_formats.create_files_df(spark, {"tl_2020_1_addr.dbf": content}), ["addr"]
    )
    file_sets.report_problems(store)
    assert sorted(file_sets.rows("addr").select("record_no", "tlid").collect()) == [
        (1, 7),
        (2, None),
    ]
    assert store.read(MISFIT_TABLE).drop("found_at").collect() == [
        ("tl_2020_1_addr", 2, "tlid", "bigint", "7b")
    ]
