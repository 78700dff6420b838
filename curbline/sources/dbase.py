"""Decoding of dBASE III attribute files. A malformed file raises ValueError."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Attribute names that would collide with database system columns.
_RESERVED_NAMES = {"gid", "tableoid", "cmax", "xmax", "cmin", "primary", "oid", "ctid"}

# Exclusive upper bound on the field width for each integer type.
_INTEGER_TYPES = ((5, "smallint"), (10, "int"), (19, "bigint"))
_MAX_DOUBLE_WIDTH = 18

# The header consists of fixed-size blocks: one with the record count and sizes, then one per field.
_HEADER_BLOCK_BYTES = 32
_FILE_HEADER_FORMAT = "<4xIHH"
_FIELD_DESCRIPTOR_FORMAT = "<11sc4xBB"
_HEADER_TERMINATOR = 0x0D
_DELETED_FLAG = ord("*")

MAX_HEADER_BYTES = 2**16

# Null markers by column type. Numeric fields use asterisks.
_NULL_PATTERNS = {"string": "^$", "boolean": r"^\??$|^\*", "date": r"^0*$|^\*"}
_NULL_NUMBER_PATTERN = r"^$|^\*"


class Field(NamedTuple):
    """A field descriptor with its sanitized column name and SQL type."""

    raw_name: str
    column_name: str
    column_type: str
    offset: int
    width: int


class DbaseHeader:
    """The field descriptors and record layout of an attribute file, parsed from its leading bytes."""

    def __init__(self, content: bytes, encoding: str):
        if len(content) < _HEADER_BLOCK_BYTES:
            raise ValueError("the attribute file has no header")
        self.n_records, header_size, self.record_size = struct.unpack_from(
            _FILE_HEADER_FORMAT, content
        )
        if header_size <= _HEADER_BLOCK_BYTES:
            raise ValueError("the attribute file has no field list")
        if len(content) < header_size:
            raise ValueError("the attribute file is cut off")
        self.content = content[:header_size]
        self.encoding = encoding
        self.fields = list(self._read_fields())
        if sum(field.width for field in self.fields) >= self.record_size:
            raise ValueError("the fields of the attribute file overrun its records")

    def offset_of(self, record_index: int) -> int:
        """Return the byte offset of the record at the given zero-based index."""
        return len(self.content) + record_index * self.record_size

    def _read_fields(self) -> Iterator[Field]:
        seen_names, offset = set(), 1
        descriptor_starts = range(
            _HEADER_BLOCK_BYTES,
            len(self.content) - _HEADER_BLOCK_BYTES + 1,
            _HEADER_BLOCK_BYTES,
        )
        for field_no, start in enumerate(descriptor_starts):
            if self.content[start] == _HEADER_TERMINATOR:
                return
            padded_name, type_code, width, decimals = struct.unpack_from(
                _FIELD_DESCRIPTOR_FORMAT, self.content, start
            )
            raw_name = padded_name.partition(b"\0")[0].rstrip(b" ")
            name = raw_name.lower().decode(self.encoding)
            if name.startswith("_") or name in _RESERVED_NAMES:
                name = f"__{name}"
            if name in seen_names:
                name = f"{name}__{field_no}"
            seen_names.add(name)
            yield Field(
                raw_name.decode(self.encoding),
                name,
                _infer_column_type(type_code, width, decimals),
                offset,
                width,
            )
            offset += width


class DbaseRecords:
    """A batch of consecutive attribute records. Text that is invalid in the header's encoding raises an error."""

    def __init__(self, header: DbaseHeader, content: bytes):
        self._header = header
        self._rows = np.frombuffer(content, np.uint8).reshape(-1, header.record_size)

    def deleted(self) -> np.ndarray:
        """Return a boolean mask of the records marked as deleted."""
        return self._rows[:, 0] == _DELETED_FLAG

    def attributes(self) -> pa.MapArray:
        """Return a map of column name to trimmed value for each record. Empty values and null markers become null."""
        fields = self._header.fields
        n_records = len(self._rows)
        names = pa.array([field.column_name for field in fields], pa.string())
        values = pa.chunked_array(
            map(self._texts, fields), pa.string()
        ).combine_chunks()
        record_indices, field_indices = np.indices((n_records, len(fields))).reshape(
            2, -1
        )
        offsets = np.arange(n_records + 1) * len(fields)
        return pa.MapArray.from_arrays(
            offsets,
            names.take(field_indices),
            values.take(field_indices * n_records + record_indices),
        )

    def _texts(self, field: Field) -> pa.Array:
        """Decode a whole column in one call. Values end at their first NUL byte, so NUL is a safe delimiter."""
        cells = np.pad(
            self._rows[:, field.offset : field.offset + field.width], ((0, 0), (0, 1))
        )
        joined = cells[np.arange(field.width + 1) <= cells.argmin(axis=1)[:, None]][
            :-1
        ].tobytes()
        values = pc.ascii_trim(
            pc.split_pattern(joined.decode(self._header.encoding), "\0").values, " "
        )
        is_missing = pc.match_substring_regex(
            values, _NULL_PATTERNS.get(field.column_type, _NULL_NUMBER_PATTERN)
        )
        return pc.if_else(is_missing, None, values)


def _infer_column_type(type_code: bytes, width: int, decimals: int) -> str:
    if type_code not in (b"N", b"F"):
        return {b"L": "boolean", b"D": "date"}.get(type_code, "string")
    if decimals:
        return (
            "double" if width <= _MAX_DOUBLE_WIDTH else f"decimal({width},{decimals})"
        )
    return next(
        (sql_type for limit, sql_type in _INTEGER_TYPES if width < limit),
        f"decimal({width},0)",
    )
