"""Jobs that load arbitrary shapefiles or attribute files into a store and report on every file set found.

Values that cannot be cast to their column type are counted in the report, and their raw text is kept in ``TABLE_misfits``.
"""

import logging

from pyspark.sql import DataFrame

from curbline.functions import lines
from curbline.functions.expressions import struct
from curbline.operators.concurrency import run_concurrently
from curbline.operators.frames import aggregate_by, with_columns
from curbline.sources.file_sets import (
    DEFAULT_ENCODING,
    MAX_COLUMNS,
    FileSets,
    find_cast_failures,
    cast_records,
    with_record_ids,
)
from curbline.sources.store import TableStore

logger = logging.getLogger(__name__)

LOAD_MODES = ("create", "append", "recreate", "schema_only")
RECORD_KEY = ["set_path", "record_no"]

_POINT_FILTER = "geometry_type IN ('point', 'multipoint')"
_LINE_FILTER = "geometry_type = 'line'"
_POLYGON_FILTER = "geometry_type = 'polygon'"
_POLYGON_COLUMNS = ["shape_id", *RECORD_KEY, "kind", "rings", "parts"]
_MAX_LOGGED_NAMES = 20


def load_table(
    files: DataFrame,
    path: str,
    table: str,
    mode: str = "create",
    empty_shapes: str = "insert",
    attributes_only: bool = False,
    encoding: str = DEFAULT_ENCODING,
    max_columns: int = MAX_COLUMNS,
) -> TableStore:
    """Load all file sets into one table of ``parts`` and typed attributes, and report on them in ``TABLE_report``.

    See :func:`write_table` for ``mode``, and :meth:`FileSets.records` for ``empty_shapes`` and ``attributes_only``.
    """
    store = TableStore(files.sparkSession, path)
    file_sets = FileSets(files, encoding)
    base_columns = (
        RECORD_KEY if attributes_only else [*RECORD_KEY, "geometry_type", "parts"]
    )
    records = file_sets.records(empty_shapes, attributes_only)
    types = file_sets.column_types(max_columns=max_columns)
    cast_failures = _write_typed_records(
        store, table, records, base_columns, types, mode
    )
    is_loaded = (
        "rows_attributes IS NOT NULL"
        if attributes_only
        else "status IN ('shapes', 'attributes_only')"
    )
    return _publish_with_report(store, table, file_sets, is_loaded, cast_failures)


def load_polygons(
    files: DataFrame, path: str, encoding: str = DEFAULT_ENCODING
) -> TableStore:
    """Create the tables ``polygons``, ``points`` and ``polygons_report`` from the polygon and point file sets.

    Both geometry tables hold each record's attributes and its ``parts`` with Z and M values. Polygons also have the
    ``shape_id``, ``kind`` and 2D ``rings`` that the polygon jobs read.
    """
    store = TableStore(files.sparkSession, path)
    file_sets = FileSets(files, encoding)
    polygons = with_columns(
        with_record_ids(file_sets.records().where(_POLYGON_FILTER), "shape_id"),
        kind="attributes['kind']",
        rings=f"transform(parts, part -> transform(part, vertex -> {struct(x='vertex.x', y='vertex.y')}))",
    )
    points = file_sets.records().where(_POINT_FILTER)
    cast_failures = run_concurrently(
        store.spark,
        lambda: _write_typed_records(
            store,
            "polygons",
            polygons,
            _POLYGON_COLUMNS,
            file_sets.column_types(_POLYGON_FILTER),
        ),
        lambda: _write_typed_records(
            store,
            "points",
            points,
            [*RECORD_KEY, "parts"],
            file_sets.column_types(_POINT_FILTER),
        ),
    )
    return _publish_with_report(
        store,
        "polygons",
        file_sets,
        f"{_POLYGON_FILTER} OR {_POINT_FILTER}",
        DataFrame.union(*cast_failures),
    )


def load_routes(
    files: DataFrame, path: str, encoding: str = DEFAULT_ENCODING
) -> TableStore:
    """Create the tables ``routes``, ``route_vertices`` and ``routes_report`` from the line file sets.

    Each record becomes a route with its attributes keyed by ``route_id``, and each of its parts becomes a ``piece``.
    Consecutive vertices that are equal in all ordinates are deduplicated.
    """
    store = TableStore(files.sparkSession, path)
    file_sets = FileSets(files, encoding)
    routes = with_record_ids(file_sets.records().where(_LINE_FILTER), "route_id")
    pieces = routes.selectExpr("route_id", "posexplode(parts) AS (piece, points)")
    vertices = pieces.selectExpr(
        "route_id",
        "piece",
        f"posexplode({lines.remove_repeated_vertices('points')}) AS (seq, vertex)",
    )
    cast_failures, _ = run_concurrently(
        store.spark,
        lambda: _write_typed_records(
            store,
            "routes",
            routes,
            ["route_id", *RECORD_KEY],
            file_sets.column_types(_LINE_FILTER),
        ),
        lambda: write_table(
            store,
            "route_vertices",
            vertices.select("route_id", "piece", "seq", "vertex.*"),
        ),
    )
    return _publish_with_report(store, "routes", file_sets, _LINE_FILTER, cast_failures)


def write_table(
    store: TableStore, table: str, df: DataFrame, mode: str = "create"
) -> DataFrame:
    """Write ``df`` to a table and return the rows written. The modes 'create' and 'schema_only' fail if it exists."""
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {LOAD_MODES}")
    if mode in ("create", "schema_only") and table in store:
        raise FileExistsError(f"{store.path} already has a table {table}")
    write = store.append if mode == "append" else store.replace
    return write(table, df.limit(0) if mode == "schema_only" else df)


def log_problems(problems: DataFrame, description_sql: str, table: str) -> None:
    """Log the number of problem rows in a stored report, and the first few as formatted by ``description_sql``."""
    if count := problems.count():
        sample_lines = [
            line
            for (line,) in problems.selectExpr(f"{description_sql} AS line")
            .orderBy("line")
            .take(_MAX_LOGGED_NAMES)
        ]
        logger.warning(
            "%d file sets were not loaded; table %s lists them all:\n%s",
            count,
            table,
            "\n".join(sample_lines),
        )


def log_cast_failures(cast_failures: DataFrame, table: str) -> None:
    """Log the number of values in a stored result of :func:`find_cast_failures`."""
    if count := cast_failures.count():
        logger.warning(
            "%d values do not fit the type of their column; table %s keeps their text",
            count,
            table,
        )


def _write_typed_records(
    store: TableStore,
    table: str,
    records: DataFrame,
    base_columns: list[str],
    types: dict[str, str],
    mode: str = "create",
) -> DataFrame:
    """Write the typed records to ``table`` and their cast failures to ``TABLE_misfits``. Return the cast failures."""
    write_table(store, table, cast_records(records, base_columns, types), mode)
    cast_failures = write_table(
        store, f"{table}_misfits", find_cast_failures(records, types), mode
    )
    log_cast_failures(cast_failures, f"{table}_misfits")
    return cast_failures


def _publish_with_report(
    store: TableStore,
    table: str,
    file_sets: FileSets,
    is_loaded: str,
    cast_failures: DataFrame,
) -> TableStore:
    report = file_sets.report().join(
        aggregate_by(cast_failures, ["set_path"], n_misfits="count(*)"),
        "set_path",
        "left",
    )
    report = with_columns(
        report, n_misfits="coalesce(n_misfits, 0)", loaded=f"({is_loaded}) IS TRUE"
    )
    report = store.replace(f"{table}_report", report)
    store.publish()
    failed_sets = report.where("NOT loaded AND status != 'shapes'")
    log_problems(
        failed_sets, "concat_ws(': ', set_path, status, problem)", f"{table}_report"
    )
    return store
