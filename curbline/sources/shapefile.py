"""Vectorized decoding of shapefile geometry records. Malformed files raise ValueError."""

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from curbline.functions.spans import lengths_to_offsets, span_indices

_FILE_CODE = 9994
HEADER_BYTES = 100
ENTRY_BYTES = 8

# The last digit of a shape type code is the geometry type. Z types (with optional M values) add 10; M types add 20.
_NULL = 0
_POINT = 1
_LINE = 3
_POLYGON = 5
_MULTIPOINT = 8
_KIND_NAMES = {
    _POINT: "point",
    _LINE: "line",
    _POLYGON: "polygon",
    _MULTIPOINT: "multipoint",
}
_SHAPE_TYPES = [
    _NULL,
    *(base_type + offset for base_type in _KIND_NAMES for offset in (0, 10, 20)),
]

# Byte offsets within a record: the shape type, a single point's coordinates, and the counts of other shape types.
_TYPE_AT, _POINT_AT, _COUNTS_AT = 8, 12, 44

# The Z and M arrays are each preceded by a min/max pair, except in single-point records.
_RANGE_BYTES = 16


class ShapeKind(NamedTuple):
    """The geometry type and Z/M flags declared in a shapefile header."""

    geometry_type: str | None
    has_z: bool
    has_m: bool


class ShapeRecords:
    """Concatenated shape records of the given sizes. All are validated on construction, so decoding cannot fail."""

    def __init__(self, shp: bytes, sizes: np.ndarray):
        if len(shp) < sizes.sum():
            raise ValueError("a shape overruns its file")
        self._shp = shp
        starts = lengths_to_offsets(sizes)[:-1]
        self._ends = np.cumsum(sizes)
        field_offsets = starts + np.array([[_TYPE_AT], [_COUNTS_AT], [_COUNTS_AT + 4]])
        self._types, first_count, second_count = self._numbers(
            field_offsets, "<u4"
        ).astype(np.int64)
        if not np.isin(self._types, _SHAPE_TYPES).all():
            raise ValueError(
                f"shape type {np.setdiff1d(self._types, _SHAPE_TYPES)[0]} is not supported"
            )
        type_masks = [
            self._types % 10 == base_type for base_type in (_NULL, _POINT, _MULTIPOINT)
        ]
        self._n_parts = np.select(type_masks, [0, 1, first_count], first_count)
        self.n_points = np.select(type_masks, [0, 1, first_count], second_count)
        self._parts_at = np.select(type_masks, [0, 0, 0], starts + _COUNTS_AT + 8)
        self._points_at = starts + np.select(
            type_masks,
            [0, _POINT_AT, _COUNTS_AT + 4],
            _COUNTS_AT + 8 + 4 * self._n_parts,
        )
        min_max_bytes = np.where(type_masks[1], 0, _RANGE_BYTES)
        self._heights_at = self._points_at + 16 * self.n_points + min_max_bytes
        self._measures_at = self._heights_at + (self._types // 10 == 1) * (
            8 * self.n_points + min_max_bytes
        )
        required_ends = np.where(
            self.n_points > 0, self._measures_at - min_max_bytes, self._points_at
        )
        if (required_ends > self._ends).any():
            raise ValueError("a shape overruns its record")
        self._bounds = bounds = self._part_bounds()
        if (np.diff(bounds) < 0).any() or (
            bounds[lengths_to_offsets(self._n_parts)]
            != lengths_to_offsets(self.n_points)
        ).any():
            raise ValueError("the parts of a shape do not add up to its vertices")

    def parts(self) -> pa.ListArray:
        """Return each record's parts (lines, rings or points) as lists of (x, y, z, m) vertices.

        z and m are null if the shape type does not support them. M values omitted from a record default to 0.
        """
        counts = self.n_points
        vertex_index = span_indices(np.zeros_like(counts), counts)
        types, ends, xy_offsets, z_offsets, m_offsets = (
            np.repeat(values, counts)
            for values in (
                self._types,
                self._ends,
                self._points_at,
                self._heights_at,
                self._measures_at,
            )
        )
        x, y = (
            self._numbers(xy_offsets + 16 * vertex_index + offset, "<f8")
            for offset in (0, 8)
        )
        z, m = (
            self._numbers(offsets + 8 * vertex_index, "<f8")
            for offsets in (z_offsets, m_offsets)
        )
        m[m_offsets + 8 * (vertex_index + 1) > ends] = 0
        ordinates = [
            x,
            y,
            pa.array(z, mask=types // 10 != 1),
            pa.array(m, mask=types < 10),
        ]
        vertices = pa.StructArray.from_arrays(ordinates, list("xyzm"))
        parts = pa.ListArray.from_arrays(self._bounds, vertices)
        return pa.ListArray.from_arrays(lengths_to_offsets(self._n_parts), parts)

    def _part_bounds(self) -> np.ndarray:
        """Return the part offsets into the flattened vertex array. In point and multipoint shapes, each point is a part."""
        counts = self._n_parts
        vertex_offsets = lengths_to_offsets(self.n_points)
        part_index = span_indices(np.zeros_like(counts), counts)
        parts_array_offsets = np.repeat(self._parts_at, counts)
        relative_starts = np.where(
            parts_array_offsets > 0,
            self._numbers(parts_array_offsets + 4 * part_index, "<u4"),
            part_index,
        )
        return np.append(
            np.repeat(vertex_offsets[:-1], counts) + relative_starts, vertex_offsets[-1]
        )

    def _numbers(self, offsets: np.ndarray, dtype: str) -> np.ndarray:
        """Read ``dtype`` values at the given, possibly unaligned, byte offsets. Out-of-bounds offsets give arbitrary values."""
        strided_view = np.ndarray(
            len(self._shp) - np.dtype(dtype).itemsize + 1,
            dtype,
            self._shp,
            strides=(1,),
        )
        return strided_view[np.minimum(offsets, len(strided_view) - 1)]


def read_header(content: bytes, file_size: int) -> ShapeKind:
    """Parse the header of a .shp or .shx file. Raise ValueError if the file is shorter than the header declares."""
    if len(content) < HEADER_BYTES:
        raise ValueError("the shapefile has no header")
    file_code, n_words = struct.unpack_from(">i20xi", content)
    if file_code != _FILE_CODE:
        raise ValueError("this is not a shapefile")
    if file_size < 2 * n_words:
        raise ValueError("the shapefile is cut off")
    (shape_type,) = struct.unpack_from("<32xi", content)
    return ShapeKind(
        _KIND_NAMES.get(shape_type % 10), shape_type // 10 == 1, shape_type > 10
    )


def read_index(entries: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Parse .shx index entries into the byte offsets and sizes of their records in the .shp file."""
    starts, lengths = 2 * np.frombuffer(entries, ">u4").reshape(-1, 2).T.astype(
        np.int64
    )
    return starts, _TYPE_AT + lengths
