"""Tests for the distributed operators on inputs that are skewed or need many iterations."""

import math
import random
from collections import Counter
from contextlib import ExitStack
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import pytest

from curbline.functions.planar import point_box
from curbline.operators import box_trees, grid
from curbline.operators.components import connected_components
from curbline.operators.concurrency import run_concurrently
from curbline.operators.grid import box_join, candidate_pairs, choose_grids
from curbline.operators.lookups import left_join_lookup
from curbline.operators.numbering import number_rows, with_running_total
from curbline.operators.scratch import (
    BucketedScratchTable,
    get_checkpoint_root,
    lasting_scratch,
    materialize,
    releasing_shuffles,
    create_scratch_folder,
    short_lived_scratch,
)
from curbline.operators.shortest_paths import distances_from_sources
from tests.brute_force.spatial import Segments
from tests.brute_force.tables import find_connected_components

BOX_SCHEMA = "box struct<xmin: double, ymin: double, xmax: double, ymax: double>"


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    root = get_checkpoint_root(spark).removeprefix("file:")
    assert spark.conf.get("spark.checkpoint.dir", "") in root
    assert files and all(root in path for path in files)


def test_bucketed_scratch_groups_without_shuffle_and_frees_partitions(spark):
    with BucketedScratchTable(spark, "test", "key", 3, part="half") as table:
        df = table.append(
            spark.range(8).selectExpr("id % 4 AS key", "int(id DIV 4) AS half")
        )
        assert (
            "Exchange"
            not in df.groupBy("key")
            .count()
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        files = [Path(name.removeprefix("file:")) for name in df.inputFiles()]
        table.free(0)
        table.free(7)
        assert sorted(df.collect()) == [(key, 1) for key in range(4)]
        assert {file.parent.name for file in files if file.exists()} == {"half=1"}


def test_short_lived_scratch_removes_only_its_own_folders(spark):
    def create_folder():
        return Path(create_scratch_folder(spark, "test").removeprefix("file:"))

    existing_folder = create_folder()
    with short_lived_scratch():
        temp_folders = [create_folder(), *run_concurrently(spark, create_folder)]
        with lasting_scratch():
            persistent_folder = create_folder()
        assert all(folder.is_dir() for folder in temp_folders)
    assert (
        existing_folder.is_dir()
        and persistent_folder.is_dir()
        and not any(folder.exists() for folder in temp_folders)
    )


@pytest.mark.usefixtures("without_coalescing")
def test_row_numbers_and_running_totals_span_partitions(spark):
    values_df = spark.range(500).selectExpr("id * 7 % 500 AS value")
    numbered_df = number_rows(values_df, ["value"], "number", first=10)
    totals_df = with_running_total(values_df, ["value"], "value", "total")
    assert len(numbered_df.inputFiles()) > 1
    assert sorted(numbered_df.collect()) == [
        (value, value + 10) for value in range(500)
    ]
    assert sorted(totals_df.collect()) == list(enumerate(accumulate(range(500))))


@pytest.mark.usefixtures("without_broadcasts", "without_coalescing")
def test_left_join_lookup_distributes_hot_key_across_tasks(spark):
    skewed_df = spark.range(600_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 = 0 THEN NULL ELSE id END AS key",
        "sha1(string(id)) AS payload",
    )
    lookup_df = materialize(
        spark.range(1000).selectExpr("id AS key", "-id AS value"), "lookup"
    )
    joined_df = left_join_lookup(skewed_df, lookup_df, "key").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    task_stats = (
        joined_df.groupBy("task")
        .agg({"payload": "max", "*": "count", "value": "count"})
        .collect()
    )
    assert sum(task["count(1)"] for task in task_stats) == 600_000
    assert sum(task["count(value)"] for task in task_stats) == 300_000 + 400
    assert max(task["count(1)"] for task in task_stats) < 200_000


@pytest.mark.usefixtures("without_broadcasts", "without_coalescing")
def test_left_join_lookup_distributes_duplicate_rows_with_any_schema(spark):
    duplicates_df = spark.range(0, 4000, 1, 20).selectExpr(
        "id div 4000 AS key", "map('a', 1) AS `odd.name`"
    )
    joined_df = left_join_lookup(
        duplicates_df, materialize(spark.range(5).toDF("key"), "lookup"), "key"
    )
    rows_per_task = Counter(
        row[0] for row in joined_df.selectExpr("spark_partition_id()").collect()
    )
    assert rows_per_task.total() == 4000 and len(rows_per_task) > 2


@pytest.mark.parametrize("least_saving", [1, grid.LEAST_SAVING])
def test_box_join_finds_each_pair_once_across_all_sizes(
    spark, monkeypatch, least_saving
):
    monkeypatch.setattr(grid, "LEAST_SAVING", least_saving)
    rng = random.Random(4)

    def generate_boxes(count):
        sizes = rng.choices([0, 0.001, 0.02, 1, 300], [30, 60, 5, 3, 2], k=count)
        return [
            (
                x := rng.gauss(0, 0.02),
                y := rng.gauss(0, 0.02),
                x + s * rng.random(),
                y + s * rng.random(),
            )
            for s in sizes
        ]

    large_distant_boxes = [
        (10.0 * n, 50.0, 10.0 * n + 3, 53.0) for n in range(200 * (least_saving == 1))
    ]
    left = generate_boxes(400)
    right = generate_boxes(300) + large_distant_boxes
    max_distance = 0.002
    joined_df = box_join(
        spark.createDataFrame(enumerate(left), f"i int, {BOX_SCHEMA}"),
        spark.createDataFrame(enumerate(right), f"j int, {BOX_SCHEMA}"),
        max_distance,
    )
    assert sorted(joined_df.collect()) == [
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if max(a[0] - b[2], b[0] - a[2], a[1] - b[3], b[1] - a[3]) <= max_distance
    ]
    assert "Cartesian" not in joined_df._jdf.queryExecution().toString()


@pytest.mark.usefixtures("without_broadcasts", "without_coalescing")
def test_box_join_distributes_skewed_cells_of_either_side_across_tasks(spark):
    def create_points_df(id_col, n_at_origin, n_elsewhere):
        x_expr = f"IF(id < {n_at_origin}, 0D, 1D) + id * 1e-9"
        points_df = spark.range(n_at_origin + n_elsewhere).selectExpr(
            f"id AS {id_col}", f"named_struct('x', {x_expr}, 'y', 0D) AS p"
        )
        return points_df.selectExpr(id_col, f"{point_box('p')} AS box")

    pairs_df = box_join(
        create_points_df("i", 3000, 20), create_points_df("j", 30, 2000), 0.001
    )
    rows = (
        pairs_df.selectExpr("i", "j", "spark_partition_id() AS task")
        .toArrow()
        .to_pylist()
    )
    assert (
        len(rows)
        == len({(row["i"], row["j"]) for row in rows})
        == 3000 * 30 + 20 * 2000
    )
    assert len({row["task"] for row in rows if row["i"] < 3000}) > 2
    assert len({row["task"] for row in rows if row["i"] >= 3000}) > 2


def test_candidate_pairs_scale_linearly_for_dense_cluster_among_large_boxes(spark):
    def create_squares_df(id_col, count, step, side, offset):
        x, y = (f"{offset} + (id {operator} 50) * {step}D" for operator in ("%", "DIV"))
        box_expr = f"named_struct('xmin', {x}, 'ymin', {y}, 'xmax', {x} + {side}, 'ymax', {y} + {side}) AS box"
        return spark.range(count).selectExpr(f"id AS {id_col}", box_expr)

    candidate_counts = []
    for count in (2000, 4000):
        points_df = create_squares_df("i", count, 0.0001, 0, 0.30004)
        small_boxes_df = create_squares_df("j", count, 0.0001, 0.00008, 0.3)
        shapes_df = small_boxes_df.union(create_squares_df("j", 20_000, 2, 1, 0))
        assert box_join(points_df, shapes_df).selectExpr(
            "count(*)", "every(j IN (0, i))"
        ).first() == (2 * count, True)
        candidate_counts.append(candidate_pairs(points_df, shapes_df).count())
    assert (
        candidate_counts[0] < 2000**2 / 50
        and candidate_counts[1] < 2.3 * candidate_counts[0]
    )


def test_deep_box_trees_find_min_distance_between_geometries(spark, monkeypatch):
    monkeypatch.setattr(box_trees, "FAN_BITS", 2)
    monkeypatch.setattr(box_trees, "STRETCH_LEVEL", 2)
    rng, random_walks = random.Random(6), []
    for size, spread in ((2, 0.01), (200, 0.01), (200, 0.01), (60, 0.1), (30, 100)):
        start = complex(rng.gauss(0, spread), rng.gauss(0, spread))
        steps = (
            complex(rng.gauss(0, 0.002), rng.gauss(0, 0.002)) for _ in range(size - 1)
        )
        random_walks.append(
            [(point.real, point.imag) for point in accumulate(steps, initial=start)]
        )
    rows = [
        (tree, 0, a, b)
        for tree, walk in enumerate(random_walks)
        for a, b in pairwise(walk)
    ]
    point = "struct<x: double, y: double>"
    segments_df = materialize(
        spark.createDataFrame(rows, f"tree int, label int, a {point}, b {point}"),
        "segments",
    )
    tree_pairs = [
        (a, b, math.inf) for a, b in combinations(range(len(random_walks)), 2)
    ]
    pairs_df = spark.createDataFrame(
        tree_pairs, "left_tree int, right_tree int, bound double"
    )
    distances_df = (
        box_trees.find_closest_segments(pairs_df, segments_df, segments_df)
        .groupBy("left_tree", "right_tree")
        .min("distance")
    )
    all_segments = Segments(enumerate(random_walks))
    expected = {
        (a, b): all_segments.distances_by_owner(random_walks[a], 1000)[b]
        for a, b, _ in tree_pairs
    }
    assert {
        (a, b): distance for a, b, distance in distances_df.collect()
    } == pytest.approx(expected)


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first = ExitStack()
    second = ExitStack()
    original_value = spark.conf.get(conf_key)
    for stack in (first, second):
        stack.enter_context(releasing_shuffles(spark))
    first.close()
    assert spark.conf.get(conf_key) == "true"
    second.close()
    assert spark.conf.get(conf_key) == original_value


def test_choose_grids_uses_coarser_grid_only_for_expensive_box_sizes():
    grids = choose_grids(
        Counter({-10: 1000, -8: 3}), Counter({-10: 1000, -6: 50, 7: 1})
    )
    assert grids == {-10: -10, -8: -10, -6: -6, 7: 7}


def test_connected_components_handles_long_paths_and_stars_with_small_tasks(spark):
    nodes = random.Random(5).sample(range(-3000, 3000), 3000)
    links = [
        *pairwise(nodes[:1500]),
        *((nodes[1500], leaf) for leaf in nodes[1501:2500]),
    ]
    links += [*zip(nodes[2500:2990:2], nodes[2501::2]), (nodes[-1], nodes[-1])]
    labels_df = connected_components(
        spark.createDataFrame(links, "a long, b long"), links_per_task=400
    )
    assert sorted(labels_df.collect()) == sorted(
        (node, min(component))
        for component in find_connected_components(
            {end for link in links for end in link}, links
        )
        for node in component
    )


def test_shortest_paths_follow_long_detours_across_blocks(spark):
    detour = [(node, node + 1, 1.0, node) for node in range(200)]
    links_df = spark.createDataFrame(
        [*detour, (0, 200, 150.5, 0), (300, 301, 1.0, 5), (7, 7, 0.0, 199)],
        "a long, b long, length double, locality long",
    )
    distances = dict(
        distances_from_sources(
            links_df, spark.createDataFrame([(0,)], "node long")
        ).collect()
    )
    assert distances == {node: min(node, 350.5 - node) for node in range(201)} | {
        300: None,
        301: None,
    }


def test_shortest_paths_converge_without_locality(spark):
    rng = random.Random(10)
    nodes = rng.sample(range(2000), 2000)
    chain = [(a, b, 0.5, rng.randrange(100)) for a, b in pairwise(nodes)]
    links_df = spark.createDataFrame(
        chain, "a long, b long, length double, locality long"
    )
    distances_df = distances_from_sources(
        links_df, spark.createDataFrame([nodes[:1]], "node long")
    )
    assert dict(distances_df.collect()) == {
        node: hops / 2 for hops, node in enumerate(nodes)
    }
