"""Read typed columns from third-party CSV files of any size, resolving columns from each file's own header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.expressions import identifier, string_array
from curbline.operators.scratch import materialize
from curbline.sources.csv_records import (
    MALFORMED,
    CsvFiles,
    list_csv_files,
    log_malformed,
)


def read_typed_csv(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read a CSV file or folder with :func:`typed_rows`, materialize the result, and log the malformed record count."""
    df = materialize(typed_rows(list_csv_files(spark, path), types), "input")
    log_malformed(df, path)
    return df.drop(MALFORMED)


def typed_rows(files: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``types``, matched case-insensitively, and cast them to their SQL types.

    Extra columns are ignored; a missing column raises ValueError. A value that fails to cast, such as NA, becomes null.
    Records with a failed cast, or with more or fewer fields than the header, keep their raw values in :data:`MALFORMED`.
    """
    csv, columns = CsvFiles(files), list(types)
    _require_columns(csv, columns)
    raw_exprs = [f"fields.{identifier(name)}" for name in columns]
    cast_exprs = [
        f"try_cast({raw_expr} AS {sql_type})"
        for raw_expr, sql_type in zip(raw_exprs, types.values())
    ]
    has_cast_error = " OR ".join(
        f"{raw_expr} != '' AND {cast_expr} IS NULL"
        for raw_expr, cast_expr in zip(raw_exprs, cast_exprs)
    )
    malformed_expr = f"coalesce(malformed, IF({has_cast_error}, array({', '.join(raw_exprs)}), NULL))"
    return (
        csv.records(columns, any_case=True)
        .selectExpr(*cast_exprs, malformed_expr)
        .toDF(*columns, MALFORMED)
    )


def _require_columns(files: CsvFiles, columns: Sequence[str]) -> None:
    missing_expr = f"filter({string_array(columns)}, wanted -> NOT exists(header, name -> lower(name) = lower(wanted)))"
    missing_df = files.headers().selectExpr("file_name", f"{missing_expr} AS missing")
    if (
        invalid_file := missing_df.where("size(missing) > 0")
        .orderBy("file_name")
        .first()
    ):
        raise ValueError(
            f"{invalid_file.file_name} lacks the columns {', '.join(invalid_file.missing)}"
        )
