"""Incremental maintenance of a month's revenue summary as its orders change.

The month's accessioned and open rows are stored in an append-only journal. A changed order line
is recorded as the delta between its new rows and its existing journal entries. Every measure is
additive across patients, so the summary is updated by adding the affected patients' new totals
and subtracting their previous totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from labledger.functions.money import total
from labledger.incremental.updates import latest_updates
from labledger.operators import audits
from labledger.operators.columns import union_by_name
from labledger.operators.joins import semi_join
from labledger.operators.revenue import MEASURES, revenue_summary
from labledger.plans.reconciliation import Reconciliation
from labledger.schema import ORDER_LINE_KEY, UPDATE_SORT_COLUMNS
from labledger.storage.scratch import materialize
from labledger.storage.store import Transaction, Store
from labledger.streaming.sink import start_stream

JOURNAL = "cohort_journal"
REVENUE_SUMMARY = "revenue_summary"

_COUNT_COLUMNS = ("n_accessioned", "n_ordered")


def track_revenue(
    recon: Reconciliation, updates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Write the initial revenue summary from ``recon.dump``, then update it on each micro-batch."""

    def build_entries(orders_df: DataFrame) -> DataFrame:
        return audits.audit_lines(recon.on(orders_df).audited, ["order_number"])

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        existing_df = semi_join(store.read(JOURNAL), batch_df, ORDER_LINE_KEY)
        reversals_df = existing_df.withColumns(
            {name: -col(name) for name in _COUNT_COLUMNS}
        )
        deltas_df = _net_journal_entries(
            build_entries(batch_df.drop(*UPDATE_SORT_COLUMNS)),
            reversals_df,
            "order_number",
        )
        deltas_df = materialize(deltas_df, "bookings")
        summary_delta_df = _compute_summary_delta(
            store.read(JOURNAL), deltas_df, recon.cancellations
        )
        summary_df = union_by_name([store.read(REVENUE_SUMMARY), summary_delta_df])
        txn.append(JOURNAL, deltas_df)
        txn.replace(
            REVENUE_SUMMARY,
            summary_df.agg(*(total(name).alias(name) for name in MEASURES)),
        )

    if JOURNAL not in store:
        initial_entries_df = materialize(build_entries(recon.dump), "opening-entries")
        audit_lines_df = initial_entries_df.groupBy(*audits.AUDIT_LINE_KEY).agg(
            *audits.sum_cohort_counts()
        )
        with store.draft() as init_txn:
            init_txn.append(JOURNAL, initial_entries_df)
            init_txn.replace(
                REVENUE_SUMMARY, revenue_summary(audit_lines_df, recon.cancellations)
            )
    return start_stream(
        latest_updates(updates), store, process_batch, "update", interval
    )


def _compute_summary_delta(
    journal_df: DataFrame, deltas_df: DataFrame, cancelled_df: DataFrame
) -> DataFrame:
    """Return the affected patients' new summary and their negated previous summary."""
    existing_df = semi_join(journal_df, deltas_df, audits.PATIENT_KEY)
    signed_df = existing_df.withColumn("sign", explode(lit([1, -1])))
    audit_lines_df = _net_journal_entries(
        signed_df, deltas_df.withColumn("sign", lit(1)), "sign"
    )
    summaries_df = revenue_summary(audit_lines_df, cancelled_df, ["sign"])
    return summaries_df.select(
        *((col(name) * col("sign")).alias(name) for name in MEASURES)
    )


def _net_journal_entries(
    entries_df: DataFrame, other_df: DataFrame, group_col: str
) -> DataFrame:
    """Sum both sets of entries by ``group_col`` and audit line, dropping groups that net to zero."""
    grouped = entries_df.unionByName(other_df).groupBy(
        group_col, *audits.AUDIT_LINE_KEY
    )
    return grouped.agg(*audits.sum_cohort_counts()).filter(
        "n_accessioned != 0 OR n_ordered != 0"
    )
