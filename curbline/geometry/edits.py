"""Merge a log of vertex edits into stored lines."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from curbline.geometry.routes import LINE_KEY, VERTEX_STRUCT
from curbline.operators.concurrency import run_concurrently
from curbline.operators.frames import aggregate_by, with_columns
from curbline.sources.store import TableStore

LINE_TABLE = "lines"
_MERGED_EDITS_TABLE = "merged_edits"

# Removals that would leave a line with fewer vertices than this are rejected.
_MIN_VERTICES = 2


def apply_edits(lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply deduplicated edits in timestamp order and return every line with ``n_applied`` and ``n_rejected``.

    An edit's vertex position depends on all earlier edits, so each line's log is replayed
    sequentially. The replay UDF handles only indices; the coordinates stay in Spark.
    """
    valid_op = "IF(op = 'remove' OR (x IS NOT NULL AND y IS NOT NULL), op, NULL)"
    edit_struct = f"struct(edited_at, edit_id, {valid_op} AS op, vertex_no, {VERTEX_STRUCT} AS vertex)"
    edit_logs = aggregate_by(
        edits, LINE_KEY, log=f"sort_array(collect_set({edit_struct}))"
    )
    replayed = lines.join(edit_logs, LINE_KEY, "left").withColumn(
        "outcome", _replay_edit_logs(F.size("points"), "log.op", "log.vertex_no")
    )
    edited_points = "transform(outcome.origins, i -> IF(i < size(points), points[i], log[i - size(points)].vertex))"
    return with_columns(
        replayed, n_applied="coalesce(outcome.n_applied, 0)"
    ).selectExpr(
        *LINE_KEY,
        f"coalesce({edited_points}, points) AS points",
        "n_applied",
        "coalesce(array_size(log), 0) - n_applied AS n_rejected",
    )


def merge_edits(store: TableStore, edits: DataFrame) -> DataFrame:
    """Apply edits that have not been merged yet, publish the result and return the stored lines."""
    if _MERGED_EDITS_TABLE in store:
        edits = edits.join(store.read(_MERGED_EDITS_TABLE), "edit_id", "left_anti")
    edited_lines = apply_edits(
        store.read(LINE_TABLE).select(*LINE_KEY, "points"), edits
    )
    stored_lines, _ = run_concurrently(
        store.spark,
        lambda: store.replace(LINE_TABLE, edited_lines),
        lambda: store.append(_MERGED_EDITS_TABLE, edits.select("edit_id").distinct()),
    )
    store.publish()
    return stored_lines


def _replay_edit_log(
    n_vertices: int, ops: list[str | None], positions: list[int | None]
) -> dict:
    """Replay one line's edits and return the source index of each final vertex and the number of edits applied.

    Indices below ``n_vertices`` refer to the original line; the rest refer to the log, offset by ``n_vertices``.
    """
    source_indices = list(range(n_vertices))
    n_applied = 0
    for source_index, (op, position) in enumerate(
        zip(ops, positions), start=n_vertices
    ):
        in_bounds = position is not None and 0 <= position < len(source_indices)
        if op == "append":
            source_indices.append(source_index)
        elif op == "insert" and (in_bounds or position == len(source_indices)):
            source_indices.insert(position, source_index)
        elif op == "replace" and in_bounds:
            source_indices[position] = source_index
        elif op == "remove" and in_bounds and len(source_indices) > _MIN_VERTICES:
            del source_indices[position]
        else:
            continue
        n_applied += 1
    return {"origins": source_indices, "n_applied": n_applied}


@F.arrow_udf(
    StructType().add("origins", ArrayType(IntegerType())).add("n_applied", LongType())
)
def _replay_edit_logs(sizes: pa.Array, ops: pa.Array, positions: pa.Array) -> pa.Array:
    results = [
        _replay_edit_log(n_vertices, line_ops, line_positions) if line_ops else {}
        for n_vertices, line_ops, line_positions in zip(
            sizes.to_pylist(), ops.to_pylist(), positions.to_pylist()
        )
    ]
    return pa.array(
        results, pa.struct({"origins": pa.list_(pa.int32()), "n_applied": pa.int64()})
    )
