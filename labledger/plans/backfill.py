"""Backfill monthly revenue summaries over the full order history."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, last_day, least, lit, when

from labledger.config import ALL_TIME, Period
from labledger.functions.dates import timestamp_literal, truncate_to_month
from labledger.operators import audits, enrich
from labledger.operators.cohorts import classify_cohort, in_cohort
from labledger.operators.joins import join_lookup
from labledger.operators.revenue import revenue_summary
from labledger.plans.reconciliation import Reconciliation
from labledger.storage.scratch import materialize
from labledger.storage.store import Store

MONTHLY_SUMMARIES = "monthly_summaries"
_MONTH_COLUMN = "order_month"


def backfill(run: Reconciliation, store: Store, n_commits: int = 2) -> list[date]:
    """Upsert summaries for months that are missing or stale in ``store``, and return those months.

    Each month is reconciled through its last day; only the as-of date of the run's period is used.
    The dump is scanned once for all months. Summaries are committed in up to ``n_commits``
    batches, so an interrupted run resumes after its last commit.

    A stored month is stale if it has a different as-of date and is not closed. It is closed if it
    ended before both its stored as-of date and the run's; only ``rerun_month`` updates it then.
    """
    if MONTHLY_SUMMARIES in store:
        dump_with_month = run.dump.withColumn(
            "_month", truncate_to_month(enrich.parse_order_time(run.rules))
        )
        as_of = lit(run.period.as_of)
        is_closed = least("as_of", as_of) > last_day(_MONTH_COLUMN)
        completed_months = store.read(MONTHLY_SUMMARIES).filter(
            is_closed | (col("as_of") == as_of)
        )
        completed_months = completed_months.select(col(_MONTH_COLUMN).alias("_month"))
        run = run.on(
            join_lookup(
                dump_with_month, completed_months, ["_month"], "left_anti"
            ).drop("_month")
        )
    history = run.billable_in(
        ALL_TIME, columns=[*audits.AUDIT_LINE_KEY, "status_clean", "order_ts"]
    )
    lines = _build_monthly_lines(history, run.period.as_of)
    lines = materialize(lines.sortWithinPartitions(_MONTH_COLUMN), "monthly-lines")

    # Safe to collect: there is only one row per calendar month.
    pending_months = sorted(
        month for (month,) in lines.select(_MONTH_COLUMN).distinct().collect()
    )
    batch_starts = (
        pending_months[:: math.ceil(len(pending_months) / n_commits)]
        if pending_months
        else [date.min]
    )
    for start, end in pairwise([*batch_starts, date.max]):
        batch = lines.filter(
            (col(_MONTH_COLUMN) >= str(start)) & (col(_MONTH_COLUMN) < str(end))
        )
        _upsert_monthly_summaries(batch, run, store)
    return pending_months


def rerun_month(run: Reconciliation, store: Store) -> None:
    """Recompute the summary for the run's entire month, leaving other months unchanged."""
    period = Period.whole_month(run.period.year, run.period.month, run.period.as_of)
    lines = _build_monthly_lines(
        replace(run, period=period).current_month, period.as_of
    )
    month_key = store.spark.range(1).select(
        truncate_to_month(timestamp_literal(period.month_start)).alias(_MONTH_COLUMN)
    )
    _upsert_monthly_summaries(lines, run, store, retract=month_key)


def _build_monthly_lines(billable: DataFrame, as_of: date) -> DataFrame:
    """Aggregate billable orders into audit lines per month.

    Unaudited rows collapse into one null-keyed line, so their month still appears in the output.
    """
    classified = billable.withColumns(
        {
            _MONTH_COLUMN: truncate_to_month(col("order_ts")),
            "cohort": classify_cohort(as_of),
        }
    )
    is_audited = in_cohort(*audits.AUDITED_COHORTS)
    key_cols = [
        when(is_audited, col(name)).alias(name) for name in audits.AUDIT_LINE_KEY
    ]
    return classified.groupBy(_MONTH_COLUMN, *key_cols).agg(*audits.count_cohort_rows())


def _upsert_monthly_summaries(
    lines: DataFrame,
    run: Reconciliation,
    store: Store,
    retract: DataFrame | None = None,
) -> None:
    summaries = revenue_summary(lines, run.cancellations, [_MONTH_COLUMN])
    summaries = summaries.withColumn("as_of", lit(run.period.as_of))
    with store.draft() as txn:
        txn.upsert(MONTHLY_SUMMARIES, summaries, [_MONTH_COLUMN], retract)
