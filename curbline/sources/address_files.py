"""Readers for address CSV files of any size and schema with an ``address`` column. All columns are read as strings."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.lookups import left_join_lookup
from curbline.operators.numbering import with_running_total
from curbline.operators.scratch import materialize, short_lived_scratch
from curbline.sources.csv_records import (
    MALFORMED,
    CsvFiles,
    list_csv_files,
    log_malformed,
)
from curbline.sources.filesystem import Folder
from curbline.sources.store import TableStore

ADDRESS_TABLE = "addresses"
MAX_COLUMNS = 20_000


class AddressFiles:
    """Reader for the files found by :func:`list_csv_files`. Each file is parsed using its own header.

    ``columns`` is the union of all header columns, in order of first appearance.
    """

    def __init__(self, spark: SparkSession, path: str, range_bytes: int | None = None):
        self.files = list_csv_files(spark, path)
        self._csv = CsvFiles(self.files, range_bytes)
        headers = self._csv.headers()
        header_columns = aggregate_by(
            headers.selectExpr(
                "file_name",
                "array_contains(header, 'address') AS fits",
                "posexplode(header)",
            ),
            ["col"],
            first="min(struct(file_name, pos))",
            unfit="min(IF(fits, NULL, file_name))",
        )
        header_columns = header_columns.orderBy("first").take(MAX_COLUMNS + 1)
        if len(header_columns) > MAX_COLUMNS:
            raise ValueError(
                f"the files in {path} have over {MAX_COLUMNS} different columns"
            )
        if invalid_path := next(
            (row.unfit for row in header_columns if row.unfit),
            None if header_columns else path,
        ):
            raise ValueError(f"{invalid_path} needs a column called address")
        self.columns = [row.col for row in header_columns]

    def records(self) -> DataFrame:
        """Return :meth:`CsvFiles.records` with all columns. Names that differ only by case get a position suffix."""
        unique_names, seen_names = [], {"address"}
        for position, name in enumerate(self.columns):
            while name != "address" and name.lower() in seen_names:
                name += str(position)
            unique_names.append(name)
            seen_names.add(name.lower())
        return self._csv.records(self.columns, unique_names)

    def indexed(self) -> DataFrame:
        """Return :meth:`records` with a zero-based ``row_index`` that runs across all files in file name order."""
        if self._csv.n_files == 1:
            return with_columns(self.records(), row_index="record_no - 1")
        counts = aggregate_by(
            self._csv.records(["address"]), ["file_name"], n="count(*)"
        )
        offsets = with_running_total(counts, ["file_name"], "n", "total").selectExpr(
            "file_name", "total - n AS row_index"
        )
        return with_columns(
            left_join_lookup(self.records(), offsets, "file_name"),
            row_index="row_index + record_no - 1",
        )


def read_addresses(spark: SparkSession, path: str) -> DataFrame:
    """Return materialized rows from address files or from a store written by :func:`load_addresses`.

    Malformed records keep their leading fields in the corresponding columns, and their count is logged.
    """
    if Folder(spark, path).contains("manifests") and ADDRESS_TABLE in (
        store := TableStore(spark, path)
    ):
        addresses = store.read(ADDRESS_TABLE)
    else:
        addresses = materialize(
            _flatten_records(AddressFiles(spark, path).records()), "input"
        )
    log_malformed(addresses, path)
    return addresses.drop(MALFORMED)


@short_lived_scratch()
def load_addresses(
    spark: SparkSession, path: str, target: str, range_bytes: int | None = None
) -> DataFrame:
    """Publish all records, with their ``row_index`` and :data:`MALFORMED`, as the table ``addresses`` and return it.

    An input column that collides with either of these names is prefixed with ``input_``.
    """
    store = TableStore(spark, target)
    stored = store.replace(
        ADDRESS_TABLE,
        _flatten_records(AddressFiles(spark, path, range_bytes).indexed(), "row_index"),
    )
    store.publish()
    log_malformed(stored, path)
    return stored


def _flatten_records(records: DataFrame, *metadata_columns: str) -> DataFrame:
    input_names = records.schema["fields"].dataType.names
    output_names = [
        f"input_{name}" if name.lower() in (*metadata_columns, MALFORMED) else name
        for name in input_names
    ]
    return records.select(*metadata_columns, "fields.*", "malformed").toDF(
        *metadata_columns, *output_names, MALFORMED
    )
