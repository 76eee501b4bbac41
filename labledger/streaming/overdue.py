"""Alerts for collected samples that the laboratory does not register in time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, collect_set, isnull, when
from pyspark.sql.streaming import StreamingQuery

from labledger.functions.dates import timestamp_literal
from labledger.incremental.updates import has_line_key
from labledger.operators.cohorts import REGISTERED_STATUSES
from labledger.operators.enrich import status_clean
from labledger.schema import ORDER_LINE_KEY
from labledger.storage.scratch import materialize
from labledger.storage.store import Transaction, Store
from labledger.streaming.sink import start_stream

WAITING_SAMPLES = "waiting_samples"
OVERDUE_SAMPLES = "overdue_samples"

COLLECTED = "Collected"


def watch_samples(
    updates: DataFrame,
    store: Store,
    allowed: timedelta = timedelta(hours=72),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of collected samples that missed their registration deadline.

    Deadlines are checked against the maximum event time seen, never processing time. Each
    micro-batch evaluates the samples it updates, which may retract an alert, and re-evaluates
    those still pending.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        prev_event_time = datetime.fromisoformat(
            store.note("clock", datetime.min.isoformat())
        )
        max_event_time = max(
            prev_event_time,
            batch_df.agg(F.max("last_changed_at")).first()[0] or prev_event_time,
        )
        samples_df = batch_df.dropna(subset="collected_at").drop("last_changed_at")
        if WAITING_SAMPLES in store:
            unchanged_df = store.read(WAITING_SAMPLES).join(
                samples_df, list(ORDER_LINE_KEY), "left_anti"
            )
            samples_df = samples_df.unionByName(unchanged_df)
        samples_df = materialize(samples_df, "samples")

        is_overdue = coalesce(
            "accessioned_at", timestamp_literal(max_event_time)
        ) > col("due_at")
        on_time_df = samples_df.filter(~is_overdue)
        txn.upsert(
            OVERDUE_SAMPLES,
            samples_df.filter(is_overdue),
            ORDER_LINE_KEY,
            retract=on_time_df,
        )
        txn.replace(WAITING_SAMPLES, on_time_df.filter(isnull("accessioned_at")))
        txn.note("clock", max_event_time.isoformat())

    return start_stream(
        track_sample_deadlines(updates, allowed),
        store,
        process_batch,
        "update",
        interval,
    )


def track_sample_deadlines(updates: DataFrame, allowed: timedelta) -> DataFrame:
    """Return each order line's first collection time, deadline and first subsequent registration.

    A late update can move the collection time earlier, so the state keeps all distinct
    registration times per line. Updates unrelated to a sample are grouped into a single null-key
    row that only advances event time.
    """
    status = col("status")
    changed_at = col("changed_at")
    is_sample_event = has_line_key() & status_clean().isin(
        COLLECTED, *REGISTERED_STATUSES
    )
    events_df = updates.withColumn("status", when(is_sample_event, status_clean()))
    key_cols = [
        when(status.isNotNull(), col(name)).alias(name) for name in ORDER_LINE_KEY
    ]
    order_lines = events_df.select(*key_cols, status, changed_at).groupBy(
        *ORDER_LINE_KEY
    )
    order_lines = order_lines.agg(
        F.min(when(status == COLLECTED, changed_at)).alias("collected_at"),
        collect_set(when(status != COLLECTED, changed_at)).alias("registrations"),
        F.max(changed_at).alias("last_changed_at"),
    )
    valid_registrations = F.filter(
        "registrations", lambda ts: ts >= col("collected_at")
    )
    return order_lines.select(
        *ORDER_LINE_KEY,
        "collected_at",
        (col("collected_at") + allowed).alias("due_at"),
        array_min(valid_registrations).alias("accessioned_at"),
        "last_changed_at",
    )
