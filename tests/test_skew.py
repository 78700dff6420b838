"""Inputs on which one key holds much of the work, or on which plain methods take quadratic time."""

import re
from collections import Counter

import numpy as np
import pytest

from curbline.functions import ring_nesting
from curbline.functions.planar import point_box
from curbline.gazetteer.staging import filter_streets_with_geometry
from curbline.geocoding import results
from curbline.geometry import polygons
from curbline.geometry.containment import split_polygons_into_strips
from curbline.geometry.outlines import Outlines
from curbline.geometry.snapping import snap_to_streets
from curbline.operators import lookups
from curbline.operators.grid import box_join
from curbline.operators.lookups import balanced_join
from curbline.plans.catalog import get_named_queries
from curbline.sources.tables import SCHEMAS, read_table
from tests.brute_force import geocoding, geometry, spatial
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("without_broadcasts", "without_coalescing")


def _count_rows_per_task(frame, key):
    """For each value of a key, how many of its rows each task made."""
    made = {}
    placed = frame.selectExpr(f"{key} AS value", "spark_partition_id() AS task")
    for value, task, count in placed.groupBy("value", "task").count().collect():
        made.setdefault(value, Counter())[task] = count
    return made


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_tiles_change_no_row(spark, monkeypatch, how):
    monkeypatch.setattr(lookups, "PAIRS_PER_TILE", 8)
    left = spark.range(200).selectExpr("nullif(int(log2(id + 1)), 6) AS key", "id AS i")
    right = spark.range(60).selectExpr(
        "nullif(5 - int(log2(id + 1)), 4) AS key", "id AS j"
    )
    plain = left.join(right, "key", how)
    assert Counter(balanced_join(left, right, ["key"], how).collect()) == Counter(
        plain.collect()
    )


def test_each_of_hundreds_of_dense_cells_is_dealt_over_the_tasks(spark):
    def points(name, per_cell):
        spot = "named_struct('x', id % 200 + .3D, 'y', .3D) AS p"
        spots = spark.range(200 * per_cell).selectExpr(f"id AS {name}", spot)
        return spots.selectExpr(name, f"{point_box('p')} AS box")

    cells = _count_rows_per_task(
        box_join(points("i", 500), points("j", 200)), "i % 200"
    )
    assert len(cells) == 200 and all(
        tasks.total() == 500 * 200 and len(tasks) > 3 for tasks in cells.values()
    )


def test_one_hot_point_is_dealt_over_the_tasks(spark, odd_dir):
    points = spark.range(200_000).selectExpr(
        "id", "named_struct('x', -100.0101D, 'y', 40.0005D) AS point"
    )
    snapped = snap_to_streets(
        points, filter_streets_with_geometry(read_table(spark, odd_dir, "street_edges"))
    )
    ((tlid, tasks),) = _count_rows_per_task(snapped, "tlid").items()
    assert tlid == 500 and tasks.total() == 200_000 and max(tasks.values()) < 70_000


@pytest.mark.parametrize(
    "brute_force", [geocoding.geocode_dispatch, spatial.reverse_geocode]
)
def test_hot_streets_corners_and_zips_are_cut_without_changing_results(
    spark, odd_dir, monkeypatch, brute_force
):
    cut = set()

    def recording(left, right, keys, how="inner", **options):
        joined = balanced_join(left, right, keys, how, **options)
        cut.update(
            keys[:1]
            * bool(
                re.search(
                    r"\b_tile\b", joined._jdf.queryExecution().analyzed().toString()
                )
            )
        )
        return joined

    monkeypatch.setattr(lookups, "PAIRS_PER_TILE", 4)
    for module in (lookups, results):
        monkeypatch.setattr(module, "balanced_join", recording)
    assert_same_rows(
        get_named_queries()[brute_force.__name__](spark, odd_dir), brute_force(odd_dir)
    )
    assert "tlid" in cut and (
        brute_force is spatial.reverse_geocode
        or cut >= {"zip", "street_phone", "fid", "fids"}
    )


def test_the_strips_of_a_zigzag_grow_in_proportion(spark):
    rings = {
        n: [(i / n, float(i % 2)) for i in range(n)] + [(1.0, -0.1), (0.0, 0.0)]
        for n in (1000, 2000, 4000)
    }
    shapes = spark.createDataFrame(
        [(n, None, None, None, [ring]) for n, ring in rings.items()],
        SCHEMAS["area_shapes"],
    )
    strips = split_polygons_into_strips(Outlines(shapes).polygons).selectExpr(
        "outline_id", "size(segments) AS copies"
    )
    copies = dict(strips.groupBy("outline_id").sum("copies").collect())
    assert all(n <= copies[n] <= 4 * n for n in rings)


def test_the_sweep_nests_rings_like_brute_force(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(polygons, "FEW_RINGS", 0)
    assert_same_rows(
        get_named_queries()["polygon_assembly"](spark, odd_dir),
        geometry.polygon_assembly(odd_dir),
    )


@pytest.mark.parametrize("side", [20, 40])
def test_each_of_many_shells_tests_only_its_own_hole(monkeypatch, side):
    tested = []
    ring_contains = ring_nesting.ring_contains
    monkeypatch.setattr(
        ring_nesting,
        "ring_contains",
        lambda *test: tested.extend(test[1]) or ring_contains(*test),
    )
    pair = np.array(
        [(0, 0), (0, 8), (8, 0), (0, 0), (1, 1), (2, 1), (1, 2), (1, 1)], float
    )
    vertices = np.concatenate(
        [pair + 10 * np.array(spot) for spot in np.ndindex(side, side)]
    )
    offsets = np.arange(0, len(vertices) + 1, 4)
    clockwise = np.tile([True, False], side**2)
    numbers = ring_nesting.assign_polygon_numbers(vertices, offsets, clockwise)
    assert numbers.tolist() == [
        sign * n for n in range(1, side**2 + 1) for sign in (1, -1)
    ]
    assert len(tested) == 2 * side**2
