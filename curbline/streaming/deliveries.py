"""Streaming jobs that process all available files and then stop. Rerun them to pick up new files.

Spark's checkpoint, stored under ``_checkpoint`` in the output folder, tracks which files have been processed.
Writes are idempotent: each micro-batch publishes one subfolder named after its batch ID and is skipped on replay
if that subfolder exists, so no rows are lost or duplicated. The stream carries only file metadata; each
micro-batch reads its files in byte ranges, so even a single very large file is spread across the cluster.
"""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbline.batch.rows import with_matches
from curbline.batch.status import geocode_with_status
from curbline.geocoding.geocoder import Geocoder
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.scratch import compact_scratch, materialize, short_lived_scratch
from curbline.sources.csv_records import IS_CSV
from curbline.sources.filesystem import Folder
from curbline.sources.folders import IS_HIDDEN, read_folder
from curbline.sources.typed_csv import typed_rows

logger = logging.getLogger(__name__)

_DELIVERY_PREFIX = "delivery-"
_STATUS_COUNT_SCHEMA = "status string, n bigint"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class AddressStream(NamedTuple):
    """A streaming DataFrame and a function that converts each micro-batch into rows with an ``address`` column."""

    stream: DataFrame
    rows_of: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> AddressStream:
    """Stream the CSV files arriving in a folder. Each must have the columns of ``schema``, which must include ``address``.

    Records that are malformed or fail a type cast keep their raw fields in an additional ``_malformed`` column.
    Files whose names start with a dot or an underscore are treated as in-progress uploads and skipped with a warning.
    """
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    if "address" not in types:
        raise ValueError("the schema of address files needs a column called address")
    hidden_files_df = read_folder(spark, path).where(f"{IS_HIDDEN} AND {IS_CSV}")
    if (
        hidden_stats := hidden_files_df.selectExpr(
            "count(*) AS n", "min(file_name)"
        ).first()
    ).n:
        logger.warning(
            "%d files wait until their names lose the leading dot or underscore, such as %s",
            *hidden_stats,
        )
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files_df = reader.load(path).selectExpr(
        "path AS file_name", "_metadata.file_path AS uri", "length AS size"
    )
    return AddressStream(files_df, partial(typed_rows, types=types))


def geocode_arrivals(
    arrivals: AddressStream, output_dir: str, geocoder: Geocoder
) -> None:
    """Geocode each micro-batch and append its rows, with their best match, to a Parquet folder."""
    _publish_micro_batches(
        arrivals,
        output_dir,
        lambda df: with_matches(materialize(df, "delivery"), geocoder),
    )


def read_geocoded(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all rows published by :func:`geocode_arrivals`."""
    return spark.read.option("recursiveFileLookup", True).parquet(output_dir)


def count_arrivals(
    arrivals: AddressStream, output_dir: str, geocoder: Geocoder
) -> None:
    """Publish cumulative row counts by geocoding status after each micro-batch."""

    def compute_running_counts(df: DataFrame) -> DataFrame:
        addresses_df = materialize(
            aggregate_by(df, ["address"], n="count(*)"), "delivery"
        )
        previous_df = read_counts(geocoder.spark, output_dir).drop("failed")
        return aggregate_by(
            geocode_with_status(addresses_df, geocoder)
            .select("status", "n")
            .union(previous_df),
            ["status"],
            n="sum(n)",
        )

    _publish_micro_batches(arrivals, output_dir, compute_running_counts)


def read_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest counts published by :func:`count_arrivals` and add a ``failed`` flag for each status."""
    batch_dirs = [
        name
        for name in Folder(spark, output_dir).names()
        if name.startswith(_DELIVERY_PREFIX)
    ]
    latest_paths = [f"{output_dir}/{name}" for name in batch_dirs[-1:]]
    counts_df = (
        spark.read.schema(_STATUS_COUNT_SCHEMA).parquet(*latest_paths)
        if latest_paths
        else spark.createDataFrame([], _STATUS_COUNT_SCHEMA)
    )
    return with_columns(counts_df, failed="status != 'success'")


def _publish_micro_batches(
    arrivals: AddressStream,
    output_dir: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    output = Folder(arrivals.stream.sparkSession, output_dir)

    @short_lived_scratch()
    @compact_scratch()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{_DELIVERY_PREFIX}{batch_id:010d}"
        if not output.contains(batch_dir):
            output.publish(
                batch_dir, transform(arrivals.rows_of(batch_df)).write.parquet
            )

    writer = arrivals.stream.writeStream.foreachBatch(write_batch).trigger(
        availableNow=True
    )
    writer.option(
        "checkpointLocation", f"{output.path}/_checkpoint"
    ).start().awaitTermination()
