"""Streaming sources: file streams over landing folders, and replays of stored tables."""

from __future__ import annotations

import json
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_xor, col, count, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from labledger.operators.sizing import get_max_partition_bytes
from labledger.session import temporary_settings
from labledger.sources.csv_files import derive_file_id, scanned_file_name
from labledger.storage.folders import OwnedFolder
from labledger.storage.store import Store

# Minimum number of micro-batches in a replay, and target input size per state partition.
_MIN_BATCHES = 3
_BYTES_PER_STATE_PARTITION = 2 * 1024 * 1024
# Metadata file recording which table version a store replays and where it is read from.
_REPLAY = "_replay"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch size in bytes: one input split per core."""
    return spark.sparkContext.defaultParallelism * get_max_partition_bytes(spark)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in ``folder``."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", get_batch_bytes(spark)
    )
    return reader.parquet(folder)


def read_csv_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``file_id``, ``file_name`` and ``size`` of new files in ``folder``.

    File contents are not read. A zero-byte file triggers a micro-batch but produces no row.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(folder, maxFilesPerTrigger=files_per_batch)
    return files_df.select(scanned_file_name(), col("length").alias("size")).select(
        derive_file_id(), "*"
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on ``key``, assuming that rows with the same key are identical.

    Streaming ``dropDuplicates`` runs only after the shuffle, so a heavily duplicated key would
    skew one task, and using an aggregation instead would keep full rows in state. Duplicates are
    therefore pre-filtered on the map side. Only the key column leaves the JVM for that step.
    """

    @arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, keys), np.arange(len(keys)))

    return stream_df.filter(is_first.asNondeterministic()(key)).dropDuplicates([key])


def replay(
    path: str, store: Store, start_job: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay a Parquet table through a streaming job and wait for the job to finish.

    Use this to backfill a job's tables. The source files are streamed directly, unless there are
    too few for several micro-batches; the table is then first rewritten as smaller files inside
    ``store``. An interrupted replay can be resumed, but raises ``ValueError`` if the source table
    has changed since.
    """
    spark = store.spark
    source_df = store.spark.read.parquet(path)
    files_df = spark.read.format("binaryFile").load(path)
    fingerprint = bit_xor(xxhash64("path", "length", "modificationTime"))
    n_files, total_bytes, version = files_df.agg(
        count("*"), F.sum("length"), fingerprint
    ).first()
    n_batches = max(_MIN_BATCHES, math.ceil(total_bytes / get_batch_bytes(spark)))
    n_partitions = min(
        spark.sparkContext.defaultParallelism,
        1 + total_bytes // _BYTES_PER_STATE_PARTITION,
    )

    if not store.root.has(_REPLAY):
        plan = {
            "version": version,
            "copy": None,
            "files_per_batch": n_files // n_batches,
        }
        if n_files < n_batches:
            staging_dir = OwnedFolder(store.root, "replay")
            rows_per_file = math.ceil(source_df.count() / (n_batches * n_partitions))
            source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                staging_dir.path, "append"
            )
            plan |= {"copy": staging_dir.name, "files_per_batch": n_partitions}
        store.root.add_text(_REPLAY, json.dumps(plan))

    plan = json.loads(store.root.read_text(_REPLAY))
    if plan["version"] != version:
        raise ValueError(
            f"{store.root.path} was built from other files than {path}; use a new one"
        )
    reader = spark.readStream.option("maxFilesPerTrigger", plan["files_per_batch"])
    stream_path = store.root.path_of(plan["copy"]) if plan["copy"] else path
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        query = start_job(reader.schema(source_df.schema).parquet(stream_path))
    query.awaitTermination()
