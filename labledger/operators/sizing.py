"""Plan-time size estimates for choosing join strategies and partition counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Up to this input size, processing in a single task is faster than shuffling.
_NEGLIGIBLE_BYTES = 256 * 1024


def estimate_input_bytes(df: DataFrame) -> float:
    """Estimate the total input size of ``df`` in bytes; return infinity if it is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    return (
        math.inf
        if input_bytes >= _get_sql_conf(df.sparkSession).defaultSizeInBytes()
        else input_bytes
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether all of the input of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_input_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return _get_sql_conf(spark).numShufflePartitions()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """How much of a file one task reads at most: ``spark.sql.files.maxPartitionBytes``."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def repartition_if_needed(df: DataFrame, growth: int = 1) -> DataFrame:
    """Repartition ``df`` before expensive per-row work if its scan has too few partitions.

    This applies when the scan would leave most cores idle, or when downstream work expands the
    data by a factor of ``growth``. A typical large scan is returned unchanged.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    n_cores = spark.sparkContext.defaultParallelism
    n_splits = input_bytes / get_max_partition_bytes(spark)
    scan_partitions = max(
        min(n_cores, input_bytes / _get_sql_conf(spark).filesOpenCostInBytes()),
        n_splits,
    )
    target_partitions = max(n_cores, n_splits * growth)
    should_repartition = (
        input_bytes * growth > _NEGLIGIBLE_BYTES
        and target_partitions > 2 * scan_partitions
    )
    return df.repartition(math.ceil(target_partitions)) if should_repartition else df


def estimate_partition_count(df: DataFrame, growth: int) -> int:
    """Estimate how many split-sized partitions are needed if the input expands ``growth`` times."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    if input_bytes == math.inf:
        return get_shuffle_partitions(spark)
    min_partitions = min(
        spark.sparkContext.defaultParallelism, input_bytes / _NEGLIGIBLE_BYTES
    )
    return math.ceil(
        max(1, min_partitions, input_bytes * growth / get_max_partition_bytes(spark))
    )


def _get_sql_conf(spark: SparkSession):
    """Return the session's JVM ``SQLConf``, which parses size strings such as ``10MB`` to bytes."""
    return spark._jsparkSession.sessionState().conf()
