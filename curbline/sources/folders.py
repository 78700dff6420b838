"""File listings: a folder tree as a DataFrame with one row per file, which is the input format of the loaders.

Each row has a ``file_name`` and either inline ``content`` or the ``uri`` and ``size`` of a stored file. Tasks
open stored files through Arrow and read only the bytes they need, so files can be of any size.
"""

import logging
import posixpath
import re
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline.functions.expressions import matches
from curbline.sources.filesystem import Folder

logger = logging.getLogger(__name__)

# SQL predicate for the hidden files that Spark's built-in readers skip.
IS_HIDDEN = matches("file_name", "(^|/)[._]")

_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "uri": pa.string(),
        "size": pa.int64(),
    }
)
# Temporary folders that Spark and this library use for in-progress writes.
_UNCOMMITTED_PATH_PATTERN = re.compile(r"(^|/)(_temporary|_draft-[0-9a-f]{32})/")


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """List a file, or all files under a folder or glob, with their relative path and ``modified_at``.

    Empty files are included, and so are names that start with a dot or an underscore. Only files from
    uncommitted writes are skipped, with a warning.
    """
    roots = {
        uri: _resolve_filesystem(uri) for uri in Folder(spark, path).matching_uris()
    }
    if not roots:
        raise FileNotFoundError(f"there is nothing at {path}")
    base_path = posixpath.commonpath([location for _, location in roots.values()])
    rows = []
    for uri, (filesystem, location) in roots.items():
        root = filesystem.get_file_info(location)
        for file in (
            [root]
            if root.is_file
            else filesystem.get_file_info(fs.FileSelector(location, recursive=True))
        ):
            if file.is_file:
                name = file.path.removeprefix(base_path).lstrip("/") or file.base_name
                file_uri = uri + quote(file.path.removeprefix(location))
                rows.append(
                    {
                        "file_name": name,
                        "modified_at": file.mtime,
                        "uri": file_uri,
                        "size": file.size,
                    }
                )
    committed = [
        row for row in rows if not _UNCOMMITTED_PATH_PATTERN.search(row["file_name"])
    ]
    if len(committed) < len(rows):
        logger.warning(
            "left out %d files of unfinished writes in %s",
            len(rows) - len(committed),
            path,
        )
    return spark.createDataFrame(pa.Table.from_pylist(committed, _LISTING_SCHEMA))


def normalize_file_listing(files: DataFrame) -> DataFrame:
    """Normalize a listing of inline or stored files to the columns ``file_name``, ``uri``, ``size`` and ``content``."""
    if "content" in files.columns:
        return files.selectExpr(
            "file_name",
            "string(NULL) AS uri",
            "bigint(length(content)) AS size",
            "content",
        )
    return files.selectExpr("file_name", "uri", "size", "binary(NULL) AS content")


def open_file(file: dict) -> pa.NativeFile:
    """Open a file within a task, from its ``uri`` if set and otherwise from its inline ``content``."""
    if file["uri"] is None:
        return pa.BufferReader(file["content"])
    filesystem, location = _resolve_filesystem(file["uri"])
    return filesystem.open_input_file(location)


def map_rows(
    df: DataFrame,
    decode: Callable[[dict, pa.Schema], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``decode`` to one row at a time, since each row may represent megabytes of data."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield from decode(*batch.slice(index, 1).to_pylist(), arrow_schema)

    return df.mapInArrow(decode_batches, schema)


def has_extension(*extensions: str) -> str:
    """Build a case-insensitive SQL predicate that checks whether ``file_name`` has one of these extensions."""
    return matches("file_name", rf"(?i)\.({'|'.join(extensions)})\z")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
