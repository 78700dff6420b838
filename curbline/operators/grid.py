"""Spatial join of bounding boxes, implemented as an equi-join on grid cells.

Box sizes and cell widths are powers of two, represented here by their exponents. Grid cells are sized for the typical
box. A cell that is dense with smaller boxes is subdivided as a quadtree, to whatever depth its density requires.
"""

from collections import Counter
from collections.abc import Collection
from math import ceil

from pyspark.sql import DataFrame

from curbline.functions.expressions import double
from curbline.functions.planar import EPSILON, boxes_intersect, padded_box
from curbline.operators.frames import (
    aggregate_by,
    with_columns,
    with_columns_no_pushdown,
)
from curbline.operators.lookups import with_join_hint, balanced_join
from curbline.operators.scratch import materialize
from curbline.operators.sizing import (
    get_broadcast_threshold,
    repartition_if_small,
    stored_bytes,
)

# The minimum cell width is about one microdegree.
_MIN_CELL_LEVEL = -20

# A box spans at most 2 ** 6 cells along either axis.
_MAX_SPAN = 6

# Cells of the base grid are at least as large as this quantile of the box sizes on each side.
_TYPICAL_SIZE_QUANTILE = 0.75

# Minimum bytes per box when estimating broadcast size, regardless of file compression.
_MIN_BOX_BYTES = 32

# A cell is dense above this many candidate pairs per box. It can be split by one of these factors along each axis.
_PAIRS_PER_BOX = 4
_SPLIT_FACTORS = (2, 4, 16)

# Another round of splits must eliminate at least this many pairs to be worth its overhead.
LEAST_SAVING = 2**18

_CELL_KEY = ["cell_x", "cell_y", "width", "left_grid", "right_grid"]


def box_join(left: DataFrame, right: DataFrame, reach: float = 0.0) -> DataFrame:
    """Join rows whose ``box`` columns are at most ``reach`` apart on both axes, returning each pair once.

    Both inputs are scanned several times, so materialize any that is expensive to compute. The right side is padded
    by ``reach`` and should be the smaller one. All other columns must have distinct names.
    """
    # Two boxes may share several cells. Deduplicate by keeping the cell with the minimum corner of their intersection.
    dedup_conditions = [
        f"cell_{axis} = {_cell_index_sql(f'greatest(left_box.{axis}min, right_box.{axis}min)')}"
        for axis in "xy"
    ]
    pairs = candidate_pairs(left, right, reach).where(
        " AND ".join([boxes_intersect("left_box", "right_box"), *dedup_conditions])
    )
    return pairs.drop(*_CELL_KEY, "left_box", "right_box")


def candidate_pairs(left: DataFrame, right: DataFrame, reach: float = 0.0) -> DataFrame:
    """Return the candidate pairs for :func:`box_join`, with one row per shared cell.

    Size histograms of both sides affect the grid layout but never the join result: they set the cell size and assign
    oversized boxes to coarser grids. They also bound the number of replicated right-side rows, which are broadcast
    if they fit. Otherwise, any cell that remains skewed because its boxes really do overlap is split into tiles.
    """
    left = _with_size(left, "box")
    right = _with_size(right, padded_box("box", reach + 2 * EPSILON))
    left_sizes, right_sizes = _collect_size_histograms(left, right)
    grid_by_size = choose_grids(left_sizes, right_sizes)
    left_grids, right_grids = (
        {grid_by_size[size] for size in sizes} for sizes in (left_sizes, right_sizes)
    )
    left_cells = _explode_to_cells(left, "left", grid_by_size, "right", right_grids)
    right_cells = _explode_to_cells(right, "right", grid_by_size, "left", left_grids)
    n_copies = sum(
        count * (ceil(2.0 ** (size - max(grid_by_size[size], grid))) + 1) ** 2
        for size, count in right_sizes.items()
        for grid in left_grids
    )
    left_cells, right_cells, n_split_copies = _split_dense_cells(
        left_cells, right_cells
    )
    bytes_per_box = max(
        stored_bytes(right) / max(right_sizes.total(), 1), _MIN_BOX_BYTES
    )
    if (n_copies + n_split_copies) * bytes_per_box <= get_broadcast_threshold(
        right.sparkSession
    ):
        return repartition_if_small(left_cells).join(
            right_cells.hint("broadcast"), _CELL_KEY
        )
    return balanced_join(left_cells, right_cells, _CELL_KEY)


def choose_grids(left_sizes: Counter, right_sizes: Counter) -> dict[int, int]:
    """Map each box size to a grid level.

    Sizes are visited in ascending order. A coarser grid is added when the boxes of a size would exceed the
    maximum span, or cover more cells of the current grid than the join has input rows.
    """
    sizes, grid_by_size = left_sizes + right_sizes, {}
    grid = max(_typical_size(left_sizes), _typical_size(right_sizes))
    for size in sorted(sizes):
        if size - grid > _MAX_SPAN or sizes[size] * 4 ** (size - grid) > sizes.total():
            grid = size
        grid_by_size[size] = grid
    return grid_by_size


def _with_size(rows: DataFrame, box: str) -> DataFrame:
    extent = f"greatest(box.xmax - box.xmin, box.ymax - box.ymin, {double(2.0**_MIN_CELL_LEVEL)})"
    with_box = (
        with_columns_no_pushdown(rows, _box=box)
        .drop("box")
        .withColumnRenamed("_box", "box")
    )
    return with_columns_no_pushdown(with_box, _size=f"int(ceil(log2({extent})))")


def _collect_size_histograms(left: DataFrame, right: DataFrame) -> list[Counter]:
    """Count the boxes of each size on both sides in a single job. Geographic coordinates allow about 30 sizes."""
    sides = (
        rows.selectExpr(f"{side} AS side", "_size")
        for side, rows in enumerate((left, right))
    )
    counts = DataFrame.union(*sides).groupBy("side", "_size").count().collect()
    return [
        Counter({size: count for row_side, size, count in counts if row_side == side})
        for side in (0, 1)
    ]


def _typical_size(sizes: Counter) -> int:
    cumulative_count = 0
    for size in sorted(sizes):
        cumulative_count += sizes[size]
        if cumulative_count >= _TYPICAL_SIZE_QUANTILE * sizes.total():
            return size
    return _MIN_CELL_LEVEL


def _explode_to_cells(
    boxes: DataFrame,
    side: str,
    grid_by_size: dict[int, int],
    other: str,
    other_grids: Collection[int],
) -> DataFrame:
    """For each grid of the other side, explode each box into its cells on the coarser of that grid and its own."""
    map_entries = ", ".join(f"{size}, {grid}" for size, grid in grid_by_size.items())
    return (
        boxes.selectExpr(
            "* EXCEPT (_size)",
            f"CAST(map({map_entries}) AS map<int, int>)[_size] AS {side}_grid",
            f"explode(CAST(array({', '.join(map(str, other_grids))}) AS array<int>)) AS {other}_grid",
        )
        .selectExpr("*", "pow(2, greatest(left_grid, right_grid)) AS width")
        .selectExpr(
            "*",
            f"explode(sequence({_cell_index_sql('box.xmin')}, {_cell_index_sql('box.xmax')})) AS cell_x",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_cell_index_sql('box.ymin')}, {_cell_index_sql('box.ymax')})) AS cell_y",
        )
        .withColumnRenamed("box", f"{side}_box")
    )


def _split_dense_cells(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Recursively subdivide dense cells. Return both sides and the number of right-side copies created."""
    sides, n_copies = {
        "left": with_columns(left, split="2"),
        "right": with_columns(right, split="2"),
    }, 0
    while True:
        dense_cells = _find_dense_cells(
            *(rows.where("split > 1") for rows in sides.values())
        )
        pairs_saved, n_new_copies = dense_cells.selectExpr(
            "coalesce(sum(saving), 0)", "sum(copies)"
        ).first()
        if pairs_saved < LEAST_SAVING:
            return sides["left"].drop("split"), sides["right"].drop("split"), n_copies
        splits = with_join_hint(
            materialize(dense_cells.select(*_CELL_KEY, "split"), "dense-cells")
        )
        sides, n_copies = {
            side: _split(rows, f"{side}_box", splits) for side, rows in sides.items()
        }, n_copies + n_new_copies


def _find_dense_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return cells whose best ``split`` should at least halve their cost, with the saving and right-side copy count.

    The estimate replicates each box to the subcells it overlaps and assumes the copies are uniformly distributed.
    Cells whose boxes all share a point are skipped, because no split can separate them.
    """
    boxes = left.selectExpr(*_CELL_KEY, "left_box AS box", "true AS is_left").union(
        right.selectExpr(*_CELL_KEY, "right_box", "false")
    )
    aggregates = {
        "n_left": "double(count_if(is_left))",
        "n_right": "double(count_if(NOT is_left))",
    }
    for factor in _SPLIT_FACTORS:
        n_subcells = " * ".join(
            "({1} - {0} + 1)".format(*_subcell_range_sql("box", axis, factor))
            for axis in "xy"
        )
        aggregates |= {
            f"left_{factor}": f"sum(IF(is_left, {n_subcells}, 0D))",
            f"right_{factor}": f"sum(IF(is_left, 0D, {n_subcells}))",
        }
    is_separable = " OR ".join(
        f"max(box.{axis}min) > min(box.{axis}max)" for axis in "xy"
    )
    cell_stats = aggregate_by(boxes, _CELL_KEY, is_spread=is_separable, **aggregates)
    split_options = ", ".join(
        f"IF(width >= {double(factor * 2.0**_MIN_CELL_LEVEL)}, struct(left_{factor} + right_{factor}"
        f" + left_{factor} * right_{factor} / {factor**2} AS work, {factor} AS split, right_{factor} AS copies), NULL)"
        for factor in _SPLIT_FACTORS
    )
    dense_cells = cell_stats.where(
        f"is_spread AND n_left * n_right > {_PAIRS_PER_BOX} * (n_left + n_right)"
    )
    best_splits = with_columns(dense_cells, best=f"least({split_options})").where(
        "2 * best.work <= n_left * n_right"
    )
    return best_splits.selectExpr(
        *_CELL_KEY,
        "best.split",
        "best.copies",
        "n_left * n_right - best.work AS saving",
    )


def _split(rows: DataFrame, box: str, splits: DataFrame) -> DataFrame:
    """Reassign the boxes in each split cell to the subcells they overlap."""
    rows = rows.drop("split").join(splits, _CELL_KEY, "left").fillna(1, ["split"])
    for axis in "xy":
        first, last = _subcell_range_sql(box, axis, "split")
        rows = with_columns(
            rows, **{f"cell_{axis}": f"explode(sequence({first}, {last}))"}
        )
    return with_columns(rows, width="width / split")


def _subcell_range_sql(box: str, axis: str, factor: int | str) -> tuple[str, str]:
    """Return SQL for the first and last subcell a box overlaps in its cell along one axis, as finer-grid indices."""
    first, last = (
        f"floor({box}.{axis}{bound} / width * {factor})" for bound in ("min", "max")
    )
    return (
        f"greatest({first}, cell_{axis} * {factor})",
        f"least({last}, (cell_{axis} + 1) * {factor} - 1)",
    )


def _cell_index_sql(coordinate: str) -> str:
    return f"floor({coordinate} / width)"
