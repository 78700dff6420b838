"""A folder of Parquet tables with atomic multi-table commits."""

import json
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.operators.sizing import empty_table
from curbline.sources.filesystem import Folder

_UNPARTITIONED_PART = "all"


class TableStore:
    """Tables made of named partitions, each a plain Parquet folder, tracked in a JSON manifest.

    Writes are staged in new folders and are visible only to this instance until :meth:`publish` commits
    the next manifest. A run that stops before committing leaves the store unchanged. Files are never deleted,
    so readers of an older version can finish.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._manifests = Folder(spark, f"{self.path}/manifests")
        manifest_names = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        self.version = (
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
        )
        self._tables = (
            json.loads(self._manifests.read_text(manifest_names[-1]))
            if manifest_names
            else {}
        )

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def parts(self, table: str) -> dict[str, str]:
        """Return a mapping from partition name to folder path for a table."""
        return {
            name: f"{self.path}/{folder}"
            for name, folder in self._entry(table)["parts"].items()
        }

    def read(
        self, table: str, partition_names: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the named partitions."""
        schema = StructType.fromJson(self._entry(table)["schema"])
        folders = [
            folder
            for name, folder in self.parts(table).items()
            if partition_names is None or name in partition_names
        ]
        if not folders:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows read back from storage."""
        folder = self._new_folder(table)
        df.write.parquet(f"{self.path}/{folder}")
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "parts": {_UNPARTITIONED_PART: folder},
        }
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, creating the table if needed. Return the appended rows read back from storage."""
        partitions = self._parts_for(table, df)
        folder = self._new_folder(table)
        df.write.parquet(f"{self.path}/{folder}")
        partitions[f"append-{len(partitions) + 1}"] = folder
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: str,
        partition_names: list[str] | None,
        sort_columns: Sequence[str] = (),
    ) -> None:
        """Write ``df`` partitioned by the SQL ``partition_expr``, replacing ``partition_names`` (the whole table if None).

        With ``sort_columns``, each partition is compacted into a few sorted files to enable data skipping.
        """
        if partition_names is None:
            self._tables.pop(table, None)
        partitions = self._parts_for(table, df)
        folder = self._new_folder(table)
        df = df.withColumn("part", F.expr(partition_expr))
        if sort_columns:
            df = df.hint("rebalance", "part").sortWithinPartitions(
                "part", *sort_columns
            )
        df.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        for name in partition_names or []:
            partitions.pop(name, None)
        for entry in Folder(self.spark, f"{self.path}/{folder}").names():
            if entry.startswith("part="):
                partitions[entry.removeprefix("part=")] = f"{folder}/{entry}"

    def publish(self) -> None:
        """Atomically commit all staged writes. Fails if a concurrent run has committed first."""
        self._manifests.publish_text(
            f"{self.version + 1:08d}.json", json.dumps(self._tables, indent=1)
        )
        self.version += 1

    def _entry(self, table: str) -> dict:
        if table not in self._tables:
            raise FileNotFoundError(f"there is no table {table} in {self.path}")
        return self._tables[table]

    def _parts_for(self, table: str, df: DataFrame) -> dict[str, str]:
        entry = self._tables.setdefault(
            table, {"schema": df.schema.jsonValue(), "parts": {}}
        )
        table_schema = StructType.fromJson(entry["schema"]).simpleString()
        df_schema = df.schema.simpleString()
        if table_schema != df_schema:
            raise ValueError(f"table {table} holds {table_schema}, not {df_schema}")
        return entry["parts"]

    def _new_folder(self, table: str) -> str:
        return f"{table}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
