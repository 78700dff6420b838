"""Builders for the dBASE files, shapefiles and zip archives used as loader test inputs."""

import io
import struct
import zipfile


def build_dbase_file(fields, records, deleted=(), encoding="latin-1"):
    """Return .dbf bytes. Fields are (name, type, width, decimals); ``deleted`` lists zero-based record indexes."""
    sizes = (len(records), 33 + 32 * len(fields), 1 + sum(field[2] for field in fields))
    content = bytearray(struct.pack("<B3xIHH20x", 3, *sizes))
    for name, field_type, width, decimals in fields:
        content += struct.pack(
            "<11sc4xBB14x", name.encode(encoding), field_type.encode(), width, decimals
        )
    content += b"\r"
    for index, record in enumerate(records):
        content += b"*" if index in deleted else b" "
        for (_, field_type, width, _), value in zip(fields, record):
            if field_type == "N":
                content += (
                    b"*" * width if value is None else str(value).encode().rjust(width)
                )
            else:
                content += (value or "").encode(encoding).ljust(width)
    return bytes(content + b"\x1a")


def build_shape_record(parts, shape_type=3):
    """Return a shape record body, or a null shape if there are no parts. Z/M ordinates are written in input order."""
    if not parts:
        return struct.pack("<i", 0)
    points = [point for part in parts for point in part]
    if shape_type % 10 == 1:
        return struct.pack(f"<i{len(points[0])}d", shape_type, *points[0])
    part_offsets = [sum(map(len, parts[:i])) for i in range(len(parts))]
    counts = (
        [len(points)]
        if shape_type % 10 == 8
        else [len(parts), len(points), *part_offsets]
    )
    xy_bytes = b"".join(struct.pack("<dd", *point[:2]) for point in points)
    zm_bytes = b"".join(
        struct.pack(f"<16x{len(points)}d", *values) for values in list(zip(*points))[2:]
    )
    return (
        struct.pack(f"<i32x{len(counts)}i", shape_type, *counts) + xy_bytes + zm_bytes
    )


def build_shapefile(shape_records):
    """Return the .shp and .shx bytes, using the highest record shape type as the file's shape type."""
    shapes = index = b""
    for record_number, body in enumerate(shape_records, start=1):
        index += struct.pack(">ii", 50 + len(shapes) // 2, len(body) // 2)
        shapes += struct.pack(">ii", record_number, len(body) // 2) + body
    header_tail = struct.pack(
        "<ii64x", 1000, max((body[0] for body in shape_records), default=3)
    )
    return [
        struct.pack(">i20xi", 9994, 50 + len(payload) // 2) + header_tail + payload
        for payload in (shapes, index)
    ]


def build_shapefile_set(stem, shape_records, dbf_content):
    """Return the .shp, .shx and .dbf contents keyed by file name."""
    return dict(
        zip(
            (f"{stem}.shp", f"{stem}.shx", f"{stem}.dbf"),
            (*build_shapefile(shape_records), dbf_content),
        )
    )


def create_files_df(spark, files):
    """Create the loaders' input DataFrame from a mapping of file name to content."""
    return spark.createDataFrame(
        list(files.items()), "file_name string, content binary"
    )


def build_zip_archive(members):
    """Return zip archive bytes for a mapping of file name to content."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()
