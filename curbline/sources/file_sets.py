"""Readers for zipped or loose shapefiles and attribute files, listed as in :mod:`curbline.sources.folders`.

The .shp, .shx and .dbf files whose paths differ only by extension form a file set. An archive is treated as a
folder containing its members. Each set is split into record ranges, which tasks decode in parallel.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from curbline.functions.expressions import literal, replace, struct
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.lookups import left_join_lookup
from curbline.operators.numbering import with_running_total
from curbline.operators.scratch import materialize
from curbline.operators.sizing import get_max_partition_bytes, estimate_scan_partitions
from curbline.sources import set_ranges
from curbline.sources.folders import has_extension, normalize_file_listing, map_rows
from curbline.sources.set_ranges import (
    BROKEN_ATTRIBUTES,
    MEMBER_EXTENSIONS,
    RANGE_SCHEMA,
    RECORD_SCHEMA,
    SUMMARY,
    Member,
)

DEFAULT_ENCODING = "ISO-8859-1"
EMPTY_SHAPE_POLICIES = ("insert", "skip", "abort")
MAX_COLUMNS = 2000
RANGE_BYTES = 2**22

_INTEGER_WIDENING_ORDER = ["smallint", "int", "bigint"]
_MAX_DECIMAL_DIGITS = 38
# Approximate cost of decoding an input byte, or the data it decompresses to, relative to scanning one.
_DECODING_COST_FACTOR = 4

_FIELD_INFO_SCHEMA = "file_name string, field_no int, raw_name string, column_name string, column_type string"


class FileSets:
    """The file sets decoded from a file listing.

    ``sets`` has one row per set and per unreadable archive. Its ``status`` is the first of these that applies:
    'unreadable', with a ``problem``, if a file is truncated or malformed; 'no_attributes' if the .dbf is missing;
    'attributes_only' if the .shp or .shx is missing; otherwise 'shapes', with ``geometry_type``, ``has_z`` and ``has_m``.
    """

    def __init__(self, files: DataFrame, encoding: str = DEFAULT_ENCODING):
        decode = partial(set_ranges.decode_range, encoding=encoding)
        decoded = materialize(
            map_rows(plan_record_ranges(files, encoding), decode, RECORD_SCHEMA),
            "records",
        )
        if not (errors := decoded.where(f"record_no < {SUMMARY}")).isEmpty():
            decoded = _propagate_range_errors(decoded, errors)
        self.sets = decoded.where(f"record_no = {SUMMARY}")
        self._records = decoded.where(f"record_no > {SUMMARY}")

    def records(
        self, empty_shapes: str = "insert", attributes_only: bool = False
    ) -> DataFrame:
        """Return the records to load, each with a one-based ``record_no``, string ``attributes`` and ``parts``.

        A shape is included even if its attribute record is marked as deleted. ``empty_shapes`` controls whether a
        shape without vertices is inserted, skipped or aborts the load. Sets without shapes return their non-deleted
        records. With ``attributes_only``, so does every intact .dbf, regardless of the state of its shapes.
        """
        if empty_shapes not in EMPTY_SHAPE_POLICIES:
            raise ValueError(f"empty_shapes must be one of {EMPTY_SHAPE_POLICIES}")
        if attributes_only:
            return with_columns(
                self._records.where("NOT deleted"), parts="IF(false, parts, NULL)"
            )
        records = self._records.where(
            "status = 'shapes' OR status = 'attributes_only' AND NOT deleted"
        )
        if empty_shapes == "abort" and (
            empty_record := records.where("n_vertices = 0").first()
        ):
            raise ValueError(
                f"record {empty_record.record_no} of {empty_record.set_path} has an empty shape"
            )
        if empty_shapes == "skip":
            records = records.where("NOT n_vertices <=> 0")
        return with_columns(records, parts="IF(n_vertices > 0, parts, NULL)")

    def report(self) -> DataFrame:
        """For each set, report how many rows :meth:`records` returns under each option and whether it would abort."""
        return aggregate_by(
            self._records.unionByName(self.sets),
            ["set_path", "status", "geometry_type"],
            has_z="max(has_z)",
            has_m="max(has_m)",
            rows_insert="IF(status = 'shapes', count_if(record_no > 0), NULL)",
            rows_skip="IF(status = 'shapes', count_if(n_vertices > 0), NULL)",
            aborts="IF(status = 'shapes', count_if(n_vertices = 0) > 0, NULL)",
            rows_attributes="IF(count(column_types) > 0, count_if(NOT deleted), NULL)",
            problem="max(problem)",
        )

    def column_types(
        self, set_filter: str = "true", max_columns: int = MAX_COLUMNS
    ) -> dict[str, str]:
        """Return the SQL type of each attribute in the sets matching the SQL predicate ``set_filter``, sorted by name.

        Types come from the file headers. On conflict, integer types are widened and all others fall back to string.
        """
        declared_types = self.sets.where(set_filter).selectExpr(
            "explode(column_types) AS (name, type)"
        )
        columns = sorted(
            aggregate_by(
                declared_types, ["name"], types="sort_array(collect_set(type))"
            ).take(max_columns + 1)
        )
        if len(columns) > max_columns:
            raise ValueError(
                f"the files have over {max_columns} different attributes; load fewer of them together"
            )
        return {name: _find_common_type(types) for name, types in columns}


def plan_record_ranges(files: DataFrame, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Return each set's summary row and record ranges of about :data:`RANGE_BYTES`, partitioned across tasks."""
    spark = files.sparkSession
    files = normalize_file_listing(files).where(
        has_extension("zip", *MEMBER_EXTENSIONS)
    )
    n_partitions = estimate_scan_partitions(
        spark, _DECODING_COST_FACTOR * (files.selectExpr("sum(size)").first()[0] or 0)
    )
    stem_sql = (
        f"IF({has_extension('zip')}, file_name, left(file_name, length(file_name) - 4))"
    )
    keyed_files = with_columns(
        files, path=stem_sql, is_archive=has_extension("zip")
    ).repartition(n_partitions, "path")
    member_sql = "min_by(struct(uri, content), file_name)"
    member_aggs = {
        extension: f"{member_sql} FILTER (WHERE {has_extension(extension)})"
        for extension in (*MEMBER_EXTENSIONS, "zip")
    }
    file_groups = aggregate_by(
        keyed_files, ["path", "is_archive"], n_files="count(*)", **member_aggs
    )
    plan_ranges = partial(
        set_ranges.plan_delivery,
        encoding=encoding,
        range_bytes=min(RANGE_BYTES, get_max_partition_bytes(spark)),
    )
    return map_rows(file_groups, plan_ranges, RANGE_SCHEMA).repartition(
        n_partitions, "set_path", "record_no"
    )


def cast_records(
    records: DataFrame, base_columns: Sequence[str], types: Mapping[str, str]
) -> DataFrame:
    """Select ``base_columns`` plus one typed column per attribute in ``types``. See :func:`find_cast_failures`."""
    typed = records.selectExpr(
        *base_columns,
        *(cast_attribute_sql(name, sql_type) for name, sql_type in types.items()),
    )
    return typed.toDF(
        *base_columns,
        *(f"__{name}" if name in base_columns else name for name in types),
    )


def cast_attribute_sql(name: str, sql_type: str) -> str:
    """Build SQL that casts an ``attributes`` entry to ``sql_type``, or null on failure. 1.0 is a valid integer."""
    value_sql = f"attributes[{literal(name)}]"
    if sql_type in _INTEGER_WIDENING_ORDER:
        return f"coalesce(try_cast({value_sql} AS {sql_type}), try_cast({replace(value_sql, '[.]0*$')} AS {sql_type}))"
    return (
        f"try_to_date({value_sql}, 'yyyyMMdd')"
        if sql_type == "date"
        else f"try_cast({value_sql} AS {sql_type})"
    )


def find_cast_failures(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return the location and raw ``text`` of every value that becomes null or is rounded when cast to its type."""
    checks = [
        "CAST(NULL AS struct<column_name: string, column_type: string, text: string>)"
    ]
    for name, sql_type in types.items():
        value_sql = f"attributes[{literal(name)}]"
        is_lossy = (
            f"{value_sql} IS NOT NULL AND {cast_attribute_sql(name, sql_type)} IS NULL"
        )
        if scale_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", sql_type):
            is_lossy += f" OR {value_sql} RLIKE '[.][0-9]{{{scale_match[1]},}}[1-9]'"
        if sql_type != "string":
            failure_sql = struct(
                column_name=literal(name), column_type=literal(sql_type), text=value_sql
            )
            checks.append(f"IF({is_lossy}, {failure_sql}, NULL)")
    return records.selectExpr(
        "set_path", "record_no", f"inline(array_compact(array({', '.join(checks)})))"
    )


def with_record_ids(records: DataFrame, id_column: str) -> DataFrame:
    """Add an ID that is unique across sets and increases with path and record number, without sorting the records."""
    sizes = with_running_total(
        aggregate_by(records, ["set_path"], last="max(record_no)"),
        ["set_path"],
        "last",
        "total",
    )
    offsets = materialize(
        sizes.selectExpr("set_path", f"total - last AS {id_column}"), "earlier-records"
    )
    return with_columns(
        left_join_lookup(records, offsets, "set_path"),
        **{id_column: f"{id_column} + record_no"},
    )


def read_attribute_schemas(
    files: DataFrame, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Return the sanitized column name and type of each field in every readable loose attribute file."""
    return map_rows(
        normalize_file_listing(files).where(has_extension("dbf")),
        partial(_describe_fields, encoding=encoding),
        _FIELD_INFO_SCHEMA,
    )


def _propagate_range_errors(decoded: DataFrame, errors: DataFrame) -> DataFrame:
    """Mark a set as unreadable if any of its ranges failed, and discard all its shapes or all its attributes."""
    errors = aggregate_by(
        errors,
        ["set_path"],
        fault="min(problem)",
        is_lost=f"any(record_no = {BROKEN_ATTRIBUTES})",
    )
    flagged = left_join_lookup(decoded, materialize(errors, "faults"), "set_path")
    geometry_columns = ("geometry_type", "has_z", "has_m", "n_vertices", "parts")
    return with_columns(
        flagged.where(f"record_no = {SUMMARY} OR is_lost IS NOT TRUE"),
        status="IF(fault IS NULL, status, 'unreadable')",
        problem=f"IF(record_no = {SUMMARY}, coalesce(problem, fault), NULL)",
        column_types="IF(is_lost, NULL, column_types)",
        **{name: f"IF(fault IS NULL, {name}, NULL)" for name in geometry_columns},
    ).drop("fault", "is_lost")


def _find_common_type(types: list[str]) -> str:
    if set(types) <= set(_INTEGER_WIDENING_ORDER):
        return max(types, key=_INTEGER_WIDENING_ORDER.index)
    precision_match = re.search(r"\d+", types[0])
    return (
        "string"
        if len(types) > 1
        or precision_match
        and int(precision_match[0]) > _MAX_DECIMAL_DIGITS
        else types[0]
    )


def _describe_fields(
    file: dict, schema: pa.Schema, encoding: str
) -> Iterator[pa.RecordBatch]:
    with ExitStack() as stack:
        try:
            fields = set_ranges.read_attribute_header(
                Member.open(file, stack), encoding
            ).fields
        except ValueError:
            return
    rows = [
        {"file_name": file["file_name"], "field_no": n, **field._asdict()}
        for n, field in enumerate(fields)
    ]
    yield pa.RecordBatch.from_pylist(rows, schema)
