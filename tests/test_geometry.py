"""Tests for geometry jobs with non-default parameters and edge cases."""

import pytest

from curbline.gazetteer.staging import deduplicate_edges
from curbline.geometry import edges, edits, routes
from curbline.sources.store import TableStore
from curbline.sources.tables import read_table
from tests.brute_force import geometry as expected
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("fractions", [(0, 1), (0.5, 0.5)])
def test_extract_line_substrings_handles_full_and_zero_length_ranges(
    spark, odd_dir, fractions
):
    substrings_df = edges.extract_line_substrings(
        deduplicate_edges(read_table(spark, odd_dir, "street_edges")), *fractions
    )
    assert_same_rows(substrings_df, expected.line_substrings(odd_dir, *fractions))


def test_clip_to_range_supports_x_ordinate(spark):
    vertices_df = spark.sql(
        "VALUES (1L, 0, 1, 0D, 0D, 0D, 1D), (1L, 0, 2, 10D, 20D, 0D, 1D) AS t(route_id, piece, seq, x, y, z, m)"
    )
    (clipped_line,) = routes.clip_to_range(vertices_df, "x", 2.5, 5).collect()
    assert clipped_line.points == [(2.5, 5.0, 0.0, 1.0), (5.0, 10.0, 0.0, 1.0)]


def test_merge_edits_skips_already_applied_edits(spark, odd_dir, tmp_path):
    store = TableStore(spark, tmp_path)
    edits_df = read_table(spark, odd_dir, "vertex_edits")
    store.replace(
        edits.LINE_TABLE,
        routes.build_route_lines(read_table(spark, odd_dir, "route_vertices")),
    )
    edits.merge_edits(store, edits_df.where("hour(edited_at) < 4"))
    merged_df = edits.merge_edits(TableStore(spark, tmp_path), edits_df)
    assert_same_rows(
        merged_df,
        [
            row.only("route_id piece points")
            for row in expected.apply_vertex_edits(odd_dir)
        ],
    )
