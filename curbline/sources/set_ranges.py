"""Cutting shapefile sets into ranges of records, and decoding those. Both run within tasks.

A set is planned from its headers and its index alone. A range of stored loose files names them, and the task that
decodes it reads just its own bytes. An archive can only be unpacked in order, so its ranges carry their bytes.
"""

import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from curbline.functions.spans import iter_batch_slices
from curbline.sources import shapefile
from curbline.sources.dbase import MAX_HEADER_BYTES, DbaseHeader, DbaseRecords
from curbline.sources.folders import open_file

MEMBER_EXTENSIONS = ("shp", "shx", "dbf")

# The record numbers of the row that describes a set, and of those that tell of a fault found in one of its ranges.
SUMMARY = 0
BROKEN_SHAPES = -1
BROKEN_ATTRIBUTES = -2

_SET_SCHEMA = """set_path string, record_no int, status string, geometry_type string, has_z boolean, has_m boolean,
    problem string, column_types map<string, string>"""
RANGE_SCHEMA = f"{_SET_SCHEMA}, n_records int, header binary, index binary, dbf binary, shp binary, dbf_uri string, shp_uri string"
RECORD_SCHEMA = f"""{_SET_SCHEMA}, deleted boolean, attributes map<string, string>, n_vertices bigint,
    parts array<array<struct<x: double, y: double, z: double, m: double>>>"""

_INDEX_BATCH_SIZE = 2**18
_CORRUPT_ARCHIVE_ERRORS = (
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
    zipfile.BadZipFile,
    zlib.error,
)


class Member(NamedTuple):
    """An open file of a set. It has a ``uri`` if other tasks can open it too."""

    file: BinaryIO | pa.NativeFile
    size: int
    uri: str | None = None

    @classmethod
    def open(cls, file: dict, closing: ExitStack) -> "Member":
        """Open a loose file until ``closing`` ends."""
        opened = closing.enter_context(open_file(file))
        return cls(opened, opened.size(), file["uri"])

    def read(self, start: int, length: int) -> bytes:
        """As many of these bytes as there are."""
        self.file.seek(start := min(start, self.size))
        return self.file.read(min(length, self.size - start))


def plan_delivery(
    row: dict, schema: pa.Schema, encoding: str, range_bytes: int
) -> Iterator[pa.RecordBatch]:
    """For a loose set, or for each set of an archive, its summary and its ranges of about ``range_bytes``."""
    with ExitStack() as closing:
        opened = {
            kind: Member.open(row[kind], closing)
            for kind in (*MEMBER_EXTENSIONS, "zip")
            if row[kind]
        }
        try:
            sets = (
                _iter_archived_sets(row["path"], opened["zip"])
                if row["zip"]
                else _open_unarchived_set(row, opened)
            )
        except _CORRUPT_ARCHIVE_ERRORS as error:
            rows = [
                {
                    "set_path": row["path"],
                    "record_no": SUMMARY,
                    "status": "unreadable",
                    "problem": str(error),
                }
            ]
        else:
            rows = (
                own
                for path, members in sets
                for own in _plan_set_ranges(path, members, encoding, range_bytes)
            )
        yield from (pa.RecordBatch.from_pylist([own], schema) for own in rows)


def decode_range(
    row: dict, schema: pa.Schema, encoding: str
) -> Iterator[pa.RecordBatch]:
    """The records of a range, and a row for any fault in it. A summary passes through."""
    if row["record_no"] == SUMMARY:
        yield pa.RecordBatch.from_pylist([row], schema)
        return
    header = DbaseHeader(row["header"], encoding)
    if row["dbf_uri"]:
        with ExitStack() as closing:
            files = {
                kind: Member.open({"uri": uri}, closing)
                for kind in ("dbf", "shp")
                if (uri := row[f"{kind}_uri"])
            }
            row |= _read_range_bytes(row, header, files)
    columns, fault = {}, BROKEN_ATTRIBUTES
    try:
        records = DbaseRecords(header, row["dbf"])
        columns, fault = {
            "deleted": records.deleted(),
            "attributes": records.attributes(),
        }, BROKEN_SHAPES
        if row["index"]:
            shapes = shapefile.ShapeRecords(
                row["shp"], shapefile.read_index(row["index"])[1]
            )
            columns |= {"n_vertices": shapes.n_points, "parts": shapes.parts()}
    except ValueError as error:
        found = {"set_path": row["set_path"], "record_no": fault, "problem": str(error)}
        yield pa.RecordBatch.from_pylist([found], schema)
    if columns:
        numbers = row["record_no"] + np.arange(row["n_records"])
        shared = {
            field.name: pa.repeat(
                pa.scalar(row.get(field.name), field.type), len(numbers)
            )
            for field in schema
        }
        yield pa.record_batch(shared | columns | {"record_no": numbers}, schema)


def read_attribute_header(member: Member, encoding: str) -> DbaseHeader:
    """The header of an attribute file, which must be as long as it declares."""
    header = DbaseHeader(member.read(0, MAX_HEADER_BYTES), encoding)
    if member.size < header.offset_of(header.n_records):
        raise ValueError("the attribute file is cut off")
    return header


def _open_unarchived_set(
    row: dict, members: dict[str, Member]
) -> list[tuple[str, dict[str, Member]]]:
    if len(members) < row["n_files"]:
        raise ValueError("two files differ only in the case of their extension")
    return [(row["path"], members)]


def _iter_archived_sets(
    path: str, zipped: Member
) -> Iterator[tuple[str, dict[str, Member]]]:
    """Check a whole archive now, and open its sets only one at a time."""
    archive = zipfile.ZipFile(zipped.file)
    sets = defaultdict(dict)
    if damaged := archive.testzip():
        raise ValueError(f"the archive's member {damaged} is damaged")
    for entry in archive.infolist():
        stem, dot, extension = entry.filename.rpartition(".")
        if dot and (kind := extension.lower()) in MEMBER_EXTENSIONS:
            if kind in sets[stem]:
                raise ValueError(f"the archive holds {entry.filename} twice")
            sets[stem][kind] = entry
    return (
        (
            f"{path}/{stem}",
            {
                kind: Member(archive.open(entry), entry.file_size)
                for kind, entry in entries.items()
            },
        )
        for stem, entries in sets.items()
    )


def _plan_set_ranges(
    path: str, members: dict[str, Member], encoding: str, range_bytes: int
) -> Iterator[dict]:
    header = kind = problem = None
    try:
        header = (
            read_attribute_header(members["dbf"], encoding)
            if "dbf" in members
            else None
        )
        kind = _read_shape_kind(members, header)
    except ValueError as error:
        problem = str(error)
    status = (
        "unreadable"
        if problem
        else "shapes" if kind else "attributes_only" if header else "no_attributes"
    )
    shared = {"set_path": path, "status": status} | (kind._asdict() if kind else {})
    types = header and {field.column_name: field.column_type for field in header.fields}
    yield shared | {"record_no": SUMMARY, "problem": problem, "column_types": types}
    if not header:
        return
    uris = {f"{name}_uri": member.uri for name, member in members.items()}
    for own in _split_record_ranges(
        header, members["shx"] if kind else None, range_bytes
    ):
        yield shared | own | {"header": header.content} | (
            uris if members["dbf"].uri else _read_range_bytes(own, header, members)
        )


def _read_shape_kind(
    members: dict[str, Member], header: DbaseHeader | None
) -> shapefile.ShapeKind | None:
    """What the shapes of a complete set are. The files of an incomplete one are only checked."""
    present = [members[name] for name in ("shp", "shx") if name in members]
    kinds = [
        shapefile.read_header(member.read(0, shapefile.HEADER_BYTES), member.size)
        for member in present
    ]
    if not header or len(present) < 2:
        return None
    if (
        n_shapes := (members["shx"].size - shapefile.HEADER_BYTES)
        // shapefile.ENTRY_BYTES
    ) != header.n_records:
        raise ValueError(
            f"there are {n_shapes} shapes for {header.n_records} attribute records"
        )
    return kinds[0]


def _split_record_ranges(
    header: DbaseHeader, index: Member | None, range_bytes: int
) -> Iterator[dict]:
    """Cut the records by their bytes in both files, so that a range of huge shapes has few."""
    entry = shapefile.ENTRY_BYTES
    for first in range(0, header.n_records, _INDEX_BATCH_SIZE):
        count = min(_INDEX_BATCH_SIZE, header.n_records - first)
        entries = (
            index.read(shapefile.HEADER_BYTES + entry * first, entry * count)
            if index
            else b""
        )
        sizes = np.full(count, header.record_size) + (
            shapefile.read_index(entries)[1] if index else 0
        )
        for part in iter_batch_slices(sizes, range_bytes):
            own_entries = entries[entry * part.start : entry * part.stop]
            yield {
                "record_no": first + part.start + 1,
                "n_records": part.stop - part.start,
                "index": own_entries,
            }


def _read_range_bytes(
    row: dict, header: DbaseHeader, members: dict[str, Member]
) -> dict[str, bytes]:
    """The attribute records of a range, and its shapes end to end. Shapes that lie so in the file are read at once."""
    starts, sizes = shapefile.read_index(row["index"])
    firsts = np.flatnonzero(starts != np.append(-1, starts + sizes)[:-1])
    stretches = zip(starts[firsts].tolist(), np.add.reduceat(sizes, firsts).tolist())
    return {
        "dbf": members["dbf"].read(
            header.offset_of(row["record_no"] - 1),
            row["n_records"] * header.record_size,
        ),
        "shp": b"".join(members["shp"].read(*stretch) for stretch in stretches),
    }
