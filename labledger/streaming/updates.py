"""Streaming jobs for order updates. None uses a watermark, so late data is never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from labledger.functions.dates import truncate_to_hour
from labledger.functions.money import total
from labledger.incremental.updates import has_line_key
from labledger.operators import audits
from labledger.operators.enrich import status_clean
from labledger.operators.joins import semi_join, join_lookup
from labledger.schema import ORDER_LINE_KEY, UPDATE_SORT_COLUMNS
from labledger.storage.scratch import materialize
from labledger.storage.store import Transaction, Store
from labledger.streaming.inputs import deduplicate_stream
from labledger.streaming.sink import start_stream

LATEST_STATUS = "latest_status"
HOURLY_ACTIVITY = "hourly_activity"
LATE_UPDATES = "late_updates"
RETURNING_PATIENTS = "returning_patients"


def track_latest_status(
    updates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain each order line's latest status. A micro-batch upserts only the lines it affects."""
    payload = struct(
        "update_id",
        "changed_at",
        status_clean().alias("status_clean"),
        "patient_name",
        "amount",
    )
    changes_df = updates.filter(has_line_key()).select(
        *ORDER_LINE_KEY, *UPDATE_SORT_COLUMNS, payload.alias("shown")
    )
    latest_df = (
        deduplicate_stream(changes_df, "update_id")
        .groupBy(*ORDER_LINE_KEY)
        .agg(
            max_by("shown", struct(*UPDATE_SORT_COLUMNS)).alias("latest"),
            F.min("changed_at").alias("first_changed_at"),
            count("*").alias("n_updates"),
        )
        .select(*ORDER_LINE_KEY, "latest.*", "first_changed_at", "n_updates")
    )

    def upsert_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.upsert(LATEST_STATUS, batch_df, ORDER_LINE_KEY)

    return start_stream(
        latest_df, store, upsert_batch, "update", interval, reads_once=True
    )


def count_hourly_activity(
    updates: DataFrame,
    store: Store,
    late_after: timedelta = timedelta(hours=24),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the count and total amount of updates per hour and status.

    An update exported more than ``late_after`` after its change time counts only towards
    ``n_late``, and its full row is appended to a side table.
    """
    group_cols = ["hour_start", "status_clean"]
    is_late = col("exported_at") - col("changed_at") > lit(late_after)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        batch_totals_df = batch_df.groupBy(
            truncate_to_hour(col("changed_at")).alias("hour_start"),
            status_clean().alias("status_clean"),
        ).agg(
            count_if(~is_late).alias("n_updates"),
            total(where=~is_late).alias("amount_total"),
            count_if(is_late).alias("n_late"),
        )
        hourly_totals = batch_totals_df.union(
            store.read_matching(HOURLY_ACTIVITY, batch_totals_df, group_cols)
        ).groupBy(*group_cols)
        hourly_totals = hourly_totals.agg(
            F.sum("n_updates").alias("n_updates"),
            total("amount_total").alias("amount_total"),
            F.sum("n_late").alias("n_late"),
        )
        txn.upsert(HOURLY_ACTIVITY, hourly_totals, group_cols)
        txn.append(LATE_UPDATES, batch_df.filter(is_late))

    return start_stream(
        deduplicate_stream(updates, "update_id"),
        store,
        process_batch,
        interval=interval,
    )


def match_returning_patients(
    updates: DataFrame,
    dump_df: DataFrame,
    history_df: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert orders absent from ``dump_df`` whose patient has billing history in ``history_df``.

    Both static tables are reduced to the required columns and materialized once at startup.
    """
    patients_df = history_df.groupBy(*audits.PATIENT_KEY).agg(
        count("*").alias("prior_rows"),
        F.max("order_ts").alias("last_prior_ts"),
        total().alias("prior_total"),
    )
    patients_df = materialize(patients_df, "patient-history")
    known_orders_df = materialize(
        dump_df.select("order_number").distinct(), "known-orders"
    )
    visit_key = ["order_number", *audits.PATIENT_KEY]
    visits = updates.dropna(subset=visit_key).groupBy(*visit_key)
    visits = visits.agg(F.min("changed_at").alias("first_changed_at"))

    def upsert_batch(batch_df: DataFrame, txn: Transaction) -> None:
        # Semi-join first so that Spark can broadcast the batch rather than all known orders.
        existing_orders_df = semi_join(known_orders_df, batch_df, ["order_number"])
        new_orders_df = join_lookup(
            batch_df, existing_orders_df, ["order_number"], "left_anti"
        )
        matched_df = join_lookup(
            new_orders_df,
            patients_df,
            audits.PATIENT_KEY,
            "inner",
            batch_df.select(*audits.PATIENT_KEY),
        )
        txn.upsert(RETURNING_PATIENTS, matched_df, visit_key)

    return start_stream(visits, store, upsert_batch, "update", interval)
