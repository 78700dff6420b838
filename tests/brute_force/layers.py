"""Reference implementations of the shapefile loaders, reading one record at a time."""

import io
import math
import struct
import zipfile
from functools import cache
from itertools import groupby, pairwise

from tests.brute_force.gazetteer import read_dbase
from tests.brute_force.geometry import assemble_rings, length, lines
from tests.brute_force.tables import Row, table

_GEOMETRY_TYPES = {1: "point", 3: "line", 5: "polygon", 8: "multipoint"}


def _is_cut(content):
    return len(content) < 100 or len(content) < 2 * int.from_bytes(content[24:28])


def _parse_parts(body):
    stream = io.BytesIO(body)

    def read_values(format_char, count, skip=0):
        size = struct.calcsize(format_char) * count
        return struct.unpack(
            f"<{count}{format_char}", stream.read(skip + size)[skip:].ljust(size, b"\0")
        )

    zm_code, base_type = divmod(*read_values("i", 1), 10)
    if base_type in (3, 5):
        n_parts, n_points = read_values("i", 2, skip=32)
        part_offsets = read_values("i", n_parts)
    else:
        (n_points,) = read_values("i", 1, skip=32) if base_type == 8 else [base_type]
        part_offsets = range(n_points)
    coords = read_values("d", 2 * n_points)
    z, m = (
        (
            read_values("d", n_points, skip=16 * (base_type != 1))
            if present
            else [None] * n_points
        )
        for present in (zm_code == 1, zm_code > 0)
    )
    vertices = list(zip(coords[::2], coords[1::2], z, m))
    return [vertices[start:stop] for start, stop in pairwise([*part_offsets, n_points])]


@cache
def _sets(data_dir):
    files, file_sets = {}, {}
    for file in table(data_dir, "layer_files"):
        if not file.file_name.lower().endswith(".zip"):
            files[file.file_name] = file.content
        elif zipfile.is_zipfile(io.BytesIO(file.content)):
            archive = zipfile.ZipFile(io.BytesIO(file.content))
            files |= {
                f"{file.file_name}/{name}": archive.read(name)
                for name in archive.namelist()
            }
        else:
            file_sets[file.file_name] = {".shp": b""}
    for name, content in files.items():
        if name[-4:].lower() in (".shp", ".shx", ".dbf"):
            file_sets.setdefault(name[:-4], {})[name[-4:].lower()] = content
    return [_read_set(path, members) for path, members in file_sets.items()]


def _read_set(path, members):
    attributes = read_dbase(members.get(".dbf", b""))
    file_set = Row(
        set_path=path,
        records=[],
        rows_attributes=attributes and sum(not r.deleted for r in attributes[1]),
    )
    if any(
        not attributes if extension == ".dbf" else _is_cut(content)
        for extension, content in members.items()
    ):
        return Row(file_set, status="unreadable")
    if len(members) < 3:
        return Row(
            file_set, status="attributes_only" if attributes else "no_attributes"
        )
    stream = io.BytesIO(members[".shp"][100:])
    shape_type = members[".shp"][32]
    for record in attributes[1]:
        parts = _parse_parts(stream.read(2 * int.from_bytes(stream.read(8)[4:])))
        file_set.records.append(
            record.only("record_no feat_id name", set_path=path, parts=parts)
        )
    n_with_geometry = sum(bool(record.parts) for record in file_set.records)
    file_set.update(
        rows_insert=len(file_set.records),
        rows_skip=n_with_geometry,
        aborts=n_with_geometry < len(file_set.records),
    )
    geometry_type = _GEOMETRY_TYPES[shape_type % 10]
    return Row(
        file_set,
        status="shapes",
        geometry_type=geometry_type,
        has_z=10 < shape_type < 20,
        has_m=shape_type > 10,
    )


def _records(data_dir, *geometry_types):
    return [
        record
        for file_set in _sets(data_dir)
        if file_set.get("geometry_type") in geometry_types
        for record in file_set.records
    ]


def _drop_consecutive_duplicates(points):
    return [point for point, _ in groupby(points)]


def layer_folder_load(data_dir):
    columns = "set_path status geometry_type has_z has_m rows_insert rows_skip aborts rows_attributes"
    return [file_set.only(columns) for file_set in _sets(data_dir)]


def polygon_shapefile_load(data_dir):
    for role, geometry_types in (
        ("invalid", ["polygon"]),
        ("point", ["point", "multipoint"]),
    ):
        for record in _records(data_dir, *geometry_types):
            base_row = record.only(
                "set_path record_no feat_id name polygon_no points",
                part_no=0,
                role="empty",
            )
            rings_2d = [
                [Row(x=x, y=y) for x, y, *_ in part]
                for part in record.parts
                if role != "point"
            ]
            ring_assignments = {
                ring.ring_no: ring.only("role polygon_no")
                for ring in assemble_rings(Row(rings=rings_2d))
            }
            if not record.parts:
                yield base_row
            for part_no, points in enumerate(record.parts, start=1):
                yield Row(
                    base_row,
                    part_no=part_no,
                    role=role,
                    points=_drop_consecutive_duplicates(points),
                ) | ring_assignments.get(part_no, {})


def route_shapefile_import(data_dir):
    for record in _records(data_dir, "line"):
        pieces = list(map(_drop_consecutive_duplicates, record.parts))
        segments = [
            segment
            for piece in pieces
            for segment in pairwise((x, y, z or 0) for x, y, z, _ in piece)
        ]
        yield record.only(
            "set_path record_no feat_id name",
            pieces=pieces or None,
            n_segments=len(segments),
            length_2d=math.fsum(math.dist(a[:2], b[:2]) for a, b in segments),
            length_3d=math.fsum(math.dist(a, b) for a, b in segments),
        )


def polygon_perimeters_3d(data_dir):
    parts_by_item = {
        (record.set_path, record.record_no): record.parts
        for record in _records(data_dir, "polygon")
    }
    for (route_id, _), points in lines(data_dir).items():
        parts_by_item.setdefault((None, route_id), []).append(points)
    for (path, item_id), parts in parts_by_item.items():
        rings = [
            part for part in parts if len(part) >= 4 and part[0][:2] == part[-1][:2]
        ]
        segments = [segment for ring in rings for segment in pairwise(ring)]
        segments = [
            (a[:2], b[:2]) if None in (a[2], b[2]) else (a[:3], b[:3])
            for a, b in segments
        ]
        if path or rings:
            perimeter_2d = math.fsum(math.dist(a[:2], b[:2]) for a, b in segments)
            perimeters = {
                "perimeter_2d": perimeter_2d,
                "perimeter_3d": math.fsum(map(length, segments)),
            }
            yield Row(set_path=path, item_id=item_id, n_rings=len(rings), **perimeters)
