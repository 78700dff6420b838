"""Tests for the physical plan properties that determine cost at scale."""

import re

import pytest

from curbline.operators import scratch
from curbline.operators.lookups import with_join_hint, prune_scan
from curbline.operators.sizing import stored_bytes
from curbline.plans.catalog import get_named_queries
from curbline.plans.inputs import build_persisted_geocoder
from curbline.sources.tables import read_table


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("address_flags", "row_id:bigint,address:string", 0),
        ("frequent_addresses", "address:string", 1),
        ("side_extents", "tlid:bigint,fromhn:string,tohn:string,side:string", 1),
        (
            "ring_validation",
            "shape_id:bigint,rings:array<array<struct<x:double,y:double>>>",
            0,
        ),
    ],
)
def test_plan_has_one_column_pruned_scan_and_no_extra_shuffles(
    spark, odd_dir, capsys, name, columns, shuffles
):
    plan = get_physical_plan(get_named_queries()[name](spark, odd_dir), capsys)
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


@pytest.mark.parametrize(
    "name", ["street_terms", "house_points", "route_lengths", "points_near_places"]
)
def test_plan_has_only_equi_joins_and_no_python_udfs(spark, odd_dir, capsys, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|SinglePartition",
        get_physical_plan(get_named_queries()[name](spark, odd_dir), capsys),
    )


@pytest.mark.parametrize(
    ("threshold", "join"), [("10MB", "BroadcastHashJoin"), ("100b", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_threshold(
    spark, odd_dir, capsys, threshold, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    probe_df = session.range(1).selectExpr("string(id) AS zip")
    assert join in get_physical_plan(
        probe_df.join(with_join_hint(read_table(session, odd_dir, "places")), "zip"),
        capsys,
    )


def test_prune_scan_pushes_down_filters_for_small_key_set(spark, capsys):
    table_df = scratch.materialize(
        spark.range(100_000).selectExpr("id AS key", "-id AS value"), "table"
    )
    pruned_df = prune_scan(
        table_df, spark.sql("VALUES 5L, 9L, 70000L, NULL AS wanted(key)"), ["key"]
    )
    plan = get_physical_plan(pruned_df, capsys)
    assert "LessThanOrEqual(key,9)" in plan and "GreaterThanOrEqual(key,70000)" in plan
    assert sorted(pruned_df.collect()) == [(5, -5), (9, -9), (70000, -70000)]


def test_shapes_with_few_rings_bypass_python_udf(spark, odd_dir):
    measures_df = get_named_queries()["polygon_measures"](spark, odd_dir)
    measures_df.collect()
    final_plan = (
        measures_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert re.findall(
        r"Python.*?(EmptyRelation|QueryStage|Scan)", final_plan, re.DOTALL
    ) == ["EmptyRelation"]


def test_small_batch_does_not_shuffle_gazetteer_tables(spark, sample_dir, monkeypatch):
    session = spark.newSession()
    plans = []
    original_stored = scratch._stored
    geocoder = build_persisted_geocoder(session, sample_dir)
    lookup_names = [
        "place_lookup",
        "street_lookup",
        "range_lookup",
        "side_lookup",
        "corner_lookup",
    ]
    min_lookup_bytes = min(
        stored_bytes(getattr(geocoder.gazetteer, name)) for name in lookup_names
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", min_lookup_bytes - 1)

    def stored_spy(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan())
        return original_stored(df, path)

    def iter_scans(node, avoids_shuffle=False):
        """Yield (table, avoids_shuffle) for each gazetteer file scanned.

        The flag is true if the nearest ancestor join broadcasts the table or filters it with a broadcast semi join.
        """
        if node.nodeName() == "LogicalRelation":
            files = node.relation().inputFiles()
            yield from (
                (match[1], avoids_shuffle)
                for file in files
                if (match := re.search(r"/gazetteer-\w+/(\w+)/", file))
            )
        for child_index in range(node.children().size()):
            if node.nodeName() == "Join":
                avoids_shuffle = "broadcast" in str(node.hint()) and (
                    child_index == 1 or str(node.joinType()) == "LeftSemi"
                )
            yield from iter_scans(node.children().apply(child_index), avoids_shuffle)

    monkeypatch.setattr(scratch, "_stored", stored_spy)
    with_zip_df = read_table(session, sample_dir, "addresses").where(
        "address RLIKE '[0-9]{5}$'"
    )
    batch_df = with_zip_df.orderBy("row_id").limit(11)
    assert scratch.materialize(geocoder.geocode(batch_df), "results").count() > 0
    scans = {scan for plan in plans for scan in iter_scans(plan)}
    assert scans - {("list_lookup", True)} == {(name, True) for name in lookup_names}


@pytest.mark.parametrize(("threshold", "most_tables"), [("10MB", 7), ("-1", 15)])
def test_geocode_dispatch_materializes_few_intermediate_tables(
    spark, odd_dir, monkeypatch, threshold, most_tables
):
    session = spark.newSession()
    paths = []
    original_stored = scratch._stored
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr(
        scratch,
        "_stored",
        lambda df, path: paths.append(path) or original_stored(df, path),
    )
    get_named_queries()["geocode_dispatch"](session, odd_dir)
    assert len(paths) <= most_tables
