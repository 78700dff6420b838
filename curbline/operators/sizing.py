"""Partitioning and broadcast heuristics based on table size and cluster parallelism."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Above this many on-disk bytes per core, Spark splits a table into enough partitions on its own.
_BYTES_PER_CORE = 4 * 2**20

# Approximate ratio of in-memory size to Parquet size for rows of short strings and numbers.
_EXPANSION_FACTOR = 16

# Spark treats a table of unknown size as unbounded, so cap sort partitions at this multiple of the shuffle parallelism.
_MAX_WAVES = 100


def stored_bytes(df: DataFrame) -> int:
    """Return the size of a DataFrame's input files from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with a size estimate of zero. Spark treats one built from an empty list as unbounded."""
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The bytes of ``spark.sql.autoBroadcastJoinThreshold``."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of a DataFrame's input files is within :func:`get_broadcast_threshold`."""
    return stored_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The bytes of ``spark.sql.files.maxPartitionBytes``."""
    return spark._jconf.filesMaxPartitionBytes()


def estimate_scan_partitions(spark: SparkSession, n_bytes: int) -> int:
    """Estimate how many partitions Spark would use to scan ``n_bytes``, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        -(-n_bytes // get_max_partition_bytes(spark)),
    )


def estimate_sort_partitions(
    df: DataFrame, expansion_factor: int = _EXPANSION_FACTOR
) -> int:
    """Estimate the partitions needed for an in-memory sort of ``expansion_factor`` times the size of the input files.

    Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition count on its own.
    """
    spark = df.sparkSession
    return min(
        estimate_scan_partitions(spark, expansion_factor * stored_bytes(df)),
        _MAX_WAVES * get_shuffle_parallelism(spark),
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a DataFrame across all cores if it is too small for Spark to split; otherwise return it unchanged."""
    return repartition_by_keys(df, *keys) if _is_small(df) else df


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into a fixed number of partitions, for work that is expensive relative to its input size."""
    spark = df.sparkSession
    n_partitions = (
        spark.sparkContext.defaultParallelism
        if _is_small(df)
        else get_shuffle_parallelism(spark)
    )
    # Hashing the keys twice keeps Spark from merging this shuffle into an earlier one, which it would coalesce.
    return df.repartition(n_partitions, *keys, *keys)


def repartition_by_range(df: DataFrame, *order_by: str) -> DataFrame:
    """Like :func:`repartition_by_keys`, but range-partition and sort each partition by the SQL expressions ``order_by``."""
    spark = df.sparkSession
    sort_exprs = [F.expr(expr) for expr in order_by]
    n_partitions = (
        spark.sparkContext.defaultParallelism
        if _is_small(df)
        else max(get_shuffle_parallelism(spark), estimate_sort_partitions(df))
    )
    return df.repartitionByRange(n_partitions, *sort_exprs).sortWithinPartitions(
        *sort_exprs
    )


def _is_small(df: DataFrame) -> bool:
    return (
        stored_bytes(df)
        <= df.sparkSession.sparkContext.defaultParallelism * _BYTES_PER_CORE
    )
