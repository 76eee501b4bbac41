"""A ``foreachBatch`` sink that writes to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from labledger.session import temporary_settings
from labledger.storage.scratch import materialize, short_lived_tables
from labledger.storage.store import Transaction, Store

# These jobs never drop late data, so their state must be able to grow beyond the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LAST_BATCH_KEY = "last_batch"


def start_stream(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, Transaction], None],
    output_mode: str = "append",
    interval: str | None = None,
    reads_once: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` with each micro-batch and a transaction.

    The batch ID is committed in the same transaction, and the checkpoint is kept in the store's
    folder. Repeating the call resumes the query after an interruption at any point: a retried
    batch is written only if it has not already been committed.

    With an ``interval`` such as ``"1 minute"`` the query runs indefinitely. Without one it stops
    after processing all available data. Each batch is materialized first, unless ``reads_once``
    indicates that ``apply_batch`` evaluates it only once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.note(_LAST_BATCH_KEY, -1):
            # Evaluating the batch updates the state store, so run it even if already committed.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_tables(store.spark), store.draft() as txn:
            # Read the batch back outside the streaming session, where AQE is disabled.
            apply_batch(
                batch_df if reads_once else materialize(batch_df, "batch", store.spark),
                txn,
            )
            txn.note(_LAST_BATCH_KEY, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with temporary_settings(stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", store.root.path_of("_stream"))
            .trigger(**trigger)
            .start()
        )
