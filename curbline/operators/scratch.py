"""Intermediate tables stored in the cluster's shared checkpoint folder, where they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from curbline.operators.concurrency import run_concurrently
from curbline.sources.filesystem import TemporaryFolder

# Config key for the folder where queries write side outputs: reports, exports and stores.
OUTPUT_DIR_CONF = "spark.curbline.outputDir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STEP_TEMP_FOLDERS: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "short_lived_scratch", default=None
)
_IS_COMPACT = ContextVar("compact_scratch", default=False)

# Per session: the number of active steps and the shuffle cleanup setting to restore after the last one.
_ACTIVE_STEPS: dict[SparkSession, tuple[int, str]] = {}
_STEPS_LOCK = Lock()

# By default Parquet checks the row group size only every 100 rows, which is too infrequent for multi-megabyte rows.
# These rows are already compressed, so a codec or dictionary encoding would only add buffer copies.
_WIDE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 2**23,
    "parquet.enable.dictionary": False,
    "compression": "none",
}

# The Parquet v2 writer uses delta encoding, which suits increasing integers.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    Only a session that runs in one process may have none; it then gets a folder that ends with it.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(
        TemporaryFolder(spark, f"file://{tempfile.gettempdir()}", "curbline").path
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder on shared storage that is removed no later than when the application ends."""
    return _new_folder(spark, purpose).path


def resolve_output_folder(spark: SparkSession, purpose: str) -> str:
    """Return a query's output folder under :data:`OUTPUT_DIR_CONF`, or a scratch folder if that is not set."""
    output_dir = spark.conf.get(OUTPUT_DIR_CONF, None)
    return (
        f"{output_dir}/{purpose}"
        if output_dir
        else create_scratch_folder(spark, purpose)
    )


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Remove the block's scratch folders on exit, so that a long run retains only one step's intermediate data."""
    folders = []
    token = _STEP_TEMP_FOLDERS.set(folders)
    try:
        yield
    finally:
        _STEP_TEMP_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def lasting_scratch() -> Iterator[None]:
    """Retain the scratch folders created in the block, even inside :func:`short_lived_scratch`."""
    token = _STEP_TEMP_FOLDERS.set(None)
    try:
        yield
    finally:
        _STEP_TEMP_FOLDERS.reset(token)


@contextmanager
def compact_scratch(is_compact: bool = True) -> Iterator[None]:
    """Toggle compact Parquet encoding for the block's scratch tables. Best for sorted rows of short strings and IDs."""
    token = _IS_COMPACT.set(is_compact)
    try:
        yield
    finally:
        _IS_COMPACT.reset(token)


def materialize(frame: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write a DataFrame to Parquet with ``options`` and read it back, to truncate lineage and make its size known."""
    return _stored(frame, create_scratch_folder(frame.sparkSession, purpose), **options)


class BucketedScratchTable(AbstractContextManager):
    """A scratch table bucketed by ``key`` for shuffle-free grouping, optionally partitioned by an integer ``part``.

    Spark tracks buckets and partitions only for catalog tables, so the table is registered for its ``with`` block.
    An unpartitioned table can still be read after the block exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        purpose: str,
        key: str,
        n_buckets: int,
        part: str | None = None,
    ):
        self._spark = spark
        self._key = key
        self._n_buckets = n_buckets
        self._part = part
        self._name = f"curbline_{uuid.uuid4().hex}"
        self._folder = _new_folder(spark, purpose)

    def __exit__(self, *exc_info: object) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows and return the full table."""
        writer = rows.write.bucketBy(self._n_buckets, self._key)
        writer.saveAsTable(
            self._name,
            "parquet",
            "append",
            self._part,
            path=self._folder.path,
            **_WIDE_ROW_WRITE_OPTIONS,
        )
        return self._spark.table(self._name)

    def free(self, part: int) -> None:
        """Drop a partition and delete its files."""
        self._spark.sql(
            f"ALTER TABLE {self._name} DROP IF EXISTS PARTITION ({self._part} = {part:d})"
        )
        self._folder.remove_entry(f"{self._part}={part:d}")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, until the session's last active block exits."""
    with _STEPS_LOCK:
        ref_count, original_setting = _ACTIVE_STEPS.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _ACTIVE_STEPS[spark] = ref_count + 1, original_setting
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        with _STEPS_LOCK:
            if (ref_count := _ACTIVE_STEPS.pop(spark)[0]) > 1:
                _ACTIVE_STEPS[spark] = ref_count - 1, original_setting
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)


@contextmanager
def scratch_step(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up a block's scratch tables and shuffle files. Yields a function that materializes its single result."""
    path = create_scratch_folder(spark, purpose)
    with releasing_shuffles(spark), short_lived_scratch():
        yield partial(_stored, path=path)


def materialize_step(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Run ``build`` inside a :func:`scratch_step` and materialize its result."""
    with scratch_step(spark, purpose) as materialize_result:
        return materialize_result(build())


def materialize_concurrently(**frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, using each keyword as the ``purpose``."""
    spark = next(iter(frames.values())).sparkSession
    return run_concurrently(
        spark,
        *(partial(materialize, frame, purpose) for purpose, frame in frames.items()),
    )


def _new_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_root(spark), purpose)
    if (step_folders := _STEP_TEMP_FOLDERS.get()) is not None:
        step_folders.append(folder)
    return folder


def _stored(frame: DataFrame, path: str, **options: str) -> DataFrame:
    options = _COMPACT_WRITE_OPTIONS | options if _IS_COMPACT.get() else options
    frame.write.mode("append").options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
