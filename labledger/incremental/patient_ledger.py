"""A persisted ledger of billed patients, used to find repeat patients without scanning order history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from labledger.config import Period, TimeRange
from labledger.functions.dates import timestamp_literal, truncate_to_month
from labledger.functions.money import count_and_total_aggs, total
from labledger.operators.audits import PATIENT_KEY
from labledger.plans.reconciliation import Reconciliation
from labledger.storage.scratch import materialize
from labledger.storage.store import Store

LEDGER_TABLE = "patient_ledger"
PATIENT_MONTHS_TABLE = "patient_months"

_PATIENT_MONTH_KEY = [*PATIENT_KEY, "order_month"]
_OPEN_MONTH_PROPERTY = "open_month"


def update_ledger(run: Reconciliation, store: Store) -> None:
    """Update the ledger to the run's cutoff, resuming from the previous run.

    The previous run's month may be incomplete, so it is reprocessed along with all later months.
    If the cutoff moves backwards, the months after it are removed from the ledger.
    """
    period = run.period
    if LEDGER_TABLE not in store:
        merge_months(
            run.patient_history(period.earlier_months), store, period.month_start
        )
    open_month = datetime.fromisoformat(
        store.note(_OPEN_MONTH_PROPERTY, datetime.min.isoformat())
    )
    replace_from = min(open_month, period.month_start)
    merge_months(
        run.patient_history(TimeRange(replace_from, period.cutoff)),
        store,
        period.month_start,
        replace_from,
    )


def merge_months(
    billable_orders: DataFrame,
    store: Store,
    open_month: datetime | None = None,
    replace_from: datetime | None = None,
) -> None:
    """Merge the billable orders of one or more whole months into the ledger.

    Monthly aggregates per patient are stored too, which makes the merge idempotent: a reprocessed
    month replaces its previous version, and only its patients are rewritten. All months from
    ``replace_from`` onwards are also replaced, even if the input has no orders for them.
    ``open_month`` is the first month that may be incomplete.
    """
    patient_months = (
        billable_orders.filter(isnotnull("patient_name"))
        .groupBy(*PATIENT_KEY, truncate_to_month(col("order_ts")).alias("order_month"))
        .agg(
            F.min("order_ts").alias("first_order_ts"),
            F.max("order_ts").alias("last_order_ts"),
            *count_and_total_aggs(),
        )
    )
    patient_months = materialize(patient_months, "patient-months")
    if replace_from and PATIENT_MONTHS_TABLE in store:
        replaced_months = store.read(PATIENT_MONTHS_TABLE).filter(
            col("order_month") >= timestamp_literal(replace_from)
        )
        replaced_months = materialize(replaced_months, "replaced-months")
    else:
        replaced_months = store.read_matching(
            PATIENT_MONTHS_TABLE, patient_months, ["order_month"]
        )
    stored_months = store.read_matching(
        PATIENT_MONTHS_TABLE, patient_months.union(replaced_months), PATIENT_KEY
    )
    retained_months = stored_months.join(
        replaced_months, _PATIENT_MONTH_KEY, "left_anti"
    )
    ledger_entries = (
        retained_months.unionByName(patient_months)
        .groupBy(*PATIENT_KEY)
        .agg(
            F.min("first_order_ts").alias("first_order_ts"),
            F.max("last_order_ts").alias("last_order_ts"),
            count("*").alias("n_months"),
            F.sum("n_rows").alias("n_rows"),
            total("amount_total").alias("amount_total"),
        )
    )
    with store.draft() as draft:
        draft.upsert(
            PATIENT_MONTHS_TABLE,
            patient_months,
            _PATIENT_MONTH_KEY,
            retract=replaced_months,
        )
        draft.upsert(LEDGER_TABLE, ledger_entries, PATIENT_KEY, retract=replaced_months)
        if open_month:
            draft.note(_OPEN_MONTH_PROPERTY, open_month.isoformat())


def read_ledger(store: Store, period: Period) -> DataFrame:
    """Read the ledger and add ``is_repeat`` relative to ``period``, which must be the latest merged month."""
    month_start = timestamp_literal(period.month_start)
    is_repeat = (col("first_order_ts") < month_start) & (
        col("last_order_ts") >= month_start
    )
    return store.read(LEDGER_TABLE).withColumn("is_repeat", is_repeat)
