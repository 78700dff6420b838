"""Status job: add a geocoding status and a standardised address to every row, in resumable chunks."""

import logging
import re
import time
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame

from curbline.batch.rows import make_room, with_matches
from curbline.functions.expressions import double
from curbline.functions.text import is_blank
from curbline.geocoding.geocoder import Geocoder
from curbline.geocoding.standard import standard_address
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.scratch import compact_scratch, materialize, short_lived_scratch
from curbline.sources.address_files import AddressFiles
from curbline.sources.csv_files import write_csv
from curbline.sources.csv_records import MALFORMED
from curbline.sources.filesystem import Folder

logger = logging.getLogger(__name__)

STATUSES = ("success", "empty", "no_results", "error")

# Chunk size sets restart granularity, not parallelism: each chunk is geocoded by the whole cluster.
DEFAULT_CHUNK_ROWS = 50_000_000

_CHUNK_NAME_PATTERN = re.compile(r"rows-\d+-(\d+)")


def geocode_with_status(
    df: DataFrame, geocoder: Geocoder, failed: str = "false"
) -> DataFrame:
    """Add ``rating`` (0 is a perfect match), the standardised address and a ``status`` to every row.

    The status is 'success' if the top result has coordinates; for any other status the other added
    columns are null. Rows matching the SQL predicate ``failed`` get the status 'error'.
    """
    output_exprs = {
        "rating": "int(rint(100 * (1 - score)))",
        **standard_address(geocoder.lexicon),
    }
    status_expr = f"""CASE WHEN {failed} THEN 'error' WHEN lat IS NOT NULL AND lon IS NOT NULL THEN 'success'
        WHEN {is_blank("address")} THEN 'empty' ELSE 'no_results' END"""
    geocoded_df = with_columns(
        with_matches(make_room(df, ["status"]), geocoder, output_exprs),
        status=status_expr,
    )
    return with_columns(
        geocoded_df,
        **{name: f"IF(status = 'success', {name}, NULL)" for name in output_exprs},
    )


@short_lived_scratch()
@compact_scratch()
def geocode_in_chunks(
    input_path: str,
    output_dir: str,
    geocoder: Geocoder,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> str:
    """Geocode a CSV input into ``output_dir/geocoded_NAME`` and return that path.

    Each completed chunk is published as a subdirectory of CSV files named after its row range. A rerun
    resumes after the last completed chunk, even with a different chunk size. Malformed rows get status 'error'.
    """
    if chunk_rows < 1:
        raise ValueError(f"a chunk needs at least one row, not {chunk_rows}")
    output = Folder(
        geocoder.spark,
        f"{output_dir}/geocoded_{input_path.rstrip('/').rpartition('/')[2]}",
    )
    completed_end_rows = [
        int(match[1])
        for match in map(_CHUNK_NAME_PATTERN.fullmatch, output.names())
        if match
    ]
    records_df = AddressFiles(geocoder.spark, input_path).indexed()
    for row_numbers, chunk in split_into_chunks(
        records_df, max(completed_end_rows, default=0), chunk_rows
    ):
        _append_chunk(chunk, geocoder, output, row_numbers)
    if not any(map(_CHUNK_NAME_PATTERN.fullmatch, output.names())):
        _append_chunk(records_df.limit(0), geocoder, output, range(1, 1))
    return output.path


def split_into_chunks(
    records_df: DataFrame, skip_rows: int, chunk_rows: int
) -> Iterator[tuple[range, DataFrame]]:
    """Yield ``(row_numbers, chunk)`` for the :meth:`AddressFiles.indexed` records after the first ``skip_rows``.

    Row numbers are 1-based. Records are materialized once in read order and never sorted; each chunk's filter
    uses Parquet statistics to skip the other chunks' data.
    """
    materialized_df = materialize(records_df, "input")
    pending_rows = range(skip_rows + 1, materialized_df.count() + 1)
    for start in range(0, len(pending_rows), chunk_rows):
        row_numbers = pending_rows[start : start + chunk_rows]
        yield row_numbers, materialized_df.where(
            f"row_index >= {row_numbers[0] - 1} AND row_index < {row_numbers[-1]}"
        )


@short_lived_scratch()
def _append_chunk(
    chunk: DataFrame, geocoder: Geocoder, output: Folder, row_numbers: range
) -> None:
    first_row = row_numbers.start
    last_row = row_numbers.stop - 1
    input_df = chunk.selectExpr("fields.*", f"malformed AS {MALFORMED}")
    geocoded_df = geocode_with_status(
        input_df, geocoder, failed=f"{MALFORMED} IS NOT NULL"
    ).drop(MALFORMED)
    output.publish(
        f"rows-{first_row:012d}-{last_row:012d}", partial(write_csv, geocoded_df)
    )
    logger.info("geocoded rows %d to %d", first_row, last_row)


def count_statuses(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the row count per status, failure count and success rate, overall or grouped by ``group_cols``."""
    return aggregate_by(
        df,
        group_cols,
        n_total="count(*)",
        **{f"n_{status}": f"count_if(status = '{status}')" for status in STATUSES},
        n_failed="count_if(status != 'success')",
        success_percent="try_divide(100 * count_if(status = 'success'), count(*))",
    )


def build_run_report(df: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Geocode rows and report :func:`count_statuses` per ``file_name``, with the run's mean seconds per address."""
    start_time = time.perf_counter()
    statuses_df = geocode_with_status(df.select("file_name", "address"), geocoder)
    counts_df = materialize(count_statuses(statuses_df, "file_name"), "statuses")
    elapsed_seconds = time.perf_counter() - start_time
    (n_rows,) = counts_df.selectExpr("sum(n_total)").first()
    return with_columns(
        counts_df, seconds_per_address=double(elapsed_seconds / (n_rows or 1))
    )
