"""Read lines from stored text files in parallel byte ranges, regardless of file size or name.

Spark's text reader silently skips files whose names start with a dot or an underscore. In this reader, a line
belongs to the range containing its first byte, and that range's task keeps reading to the end of the line.
"""

import io
from codecs import BOM_UTF8
from collections.abc import Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame

from curbline.operators.frames import with_columns
from curbline.operators.sizing import get_max_partition_bytes, estimate_scan_partitions
from curbline.sources.csv_records import CODECS, RANGE_BYTES
from curbline.sources.folders import has_extension, map_rows, open_file

_BATCH_BYTES = 2**20


def read_lines(files_df: DataFrame, range_bytes: int | None = None) -> DataFrame:
    """Read the UTF-8 files listed by :func:`read_folder` into one (``file_name``, ``value``) row per line.

    Lines end at LF, CRLF, CR or end of file. A byte-order mark is ignored, and invalid UTF-8 bytes are replaced with
    U+FFFD. Compressed files are not split. The result does not depend on the size or number of ranges.
    """
    spark = files_df.sparkSession
    files_df = files_df.where("size > 0").select("file_name", "uri", "size")
    step_expr = f"IF({has_extension(*CODECS)}, size, {range_bytes or min(RANGE_BYTES, get_max_partition_bytes(spark))}L)"
    ranges_df = with_columns(
        files_df, start=f"explode(sequence(0L, size - 1, {step_expr}))"
    )
    n_partitions = estimate_scan_partitions(
        spark, files_df.selectExpr("sum(size)").first()[0] or 0
    )
    partitioned_df = with_columns(ranges_df, stop=f"start + {step_expr}").repartition(
        n_partitions, "file_name", "start"
    )
    return map_rows(partitioned_df, _read_range, "file_name string, value string")


def _read_range(row: dict, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    codec = CODECS.get(row["file_name"].rpartition(".")[2].lower())
    with open_file(row) as file, io.BufferedReader(
        pa.CompressedInputStream(file, codec) if codec else file
    ) as stream:
        position = (
            stream.seek(row["start"] - 1) + len(stream.readline())
            if row["start"]
            else 0
        )
        stop = inf if codec else row["stop"]
        while position < stop and (
            content := _read_complete_lines(stream, min(_BATCH_BYTES, stop - position))
        ):
            lines = content.removeprefix(b"" if position else BOM_UTF8).splitlines()
            values = [line.decode(errors="replace") for line in lines]
            yield pa.record_batch([[row["file_name"]] * len(values), values], schema)
            position += len(content)


def _read_complete_lines(stream: io.BufferedReader, n_bytes: int) -> bytes:
    """Read in full every line that starts within the next ``n_bytes``."""
    return stream.read(n_bytes - 1) + stream.readline()
