"""Named queries that merge updates and revisions into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labledger.config import DEFAULT_OPTIONS, Options
from labledger.incremental import (
    open_revenue,
    patient_ledger,
    realignment,
    restatement,
    status_history,
    updates,
)
from labledger.operators.territory import creator_territories
from labledger.plans.reconciliation import Reconciliation
from labledger.sources.csv_files import CsvFiles
from labledger.sources.lookups import parse_sheets, filter_valid_sheet_records
from labledger.sources.tables import TableCatalog
from labledger.storage.store import Store

# Number of batches the updates table is split into, by export time, for merging.
N_BATCHES = 3


def upsert_order_updates(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Initialise the orders table from the dump, upsert the updates in batches, and return it."""
    tables = TableCatalog(spark, data_dir)
    store = Store.at(spark, options.output)
    updates.initialize_orders_table(tables.dump, store)
    for batch in updates.split_by_export_time(tables.updates, N_BATCHES):
        updates.merge_updates(batch, store)
    with store.draft() as draft:
        draft.compact(updates.ORDERS_TABLE)
    return store.read(updates.ORDERS_TABLE).drop("changed_at")


def restated_revenue_summary(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare the closed month's totals before and after applying later updates."""
    run = Reconciliation.from_folder(spark, data_dir, options)
    restated = restatement.restate(run, TableCatalog(spark, data_dir).updates)
    return restatement.compare_summaries(run.summary, restated.summary)


def cohort_report_changes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the order lines added, removed or changed in each cohort report by later updates."""
    run = Reconciliation.from_folder(spark, data_dir, options)
    restated = restatement.restate(run, TableCatalog(spark, data_dir).updates)
    return restatement.diff_cohorts(run.cohorts, restated.cohorts)


def deduction_outcomes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare how often open orders with and without a deduction reason were later registered."""
    run = Reconciliation.from_folder(spark, data_dir, options)
    return open_revenue.summarize_deduction_outcomes(
        run, TableCatalog(spark, data_dir).updates
    )


def open_revenue_rollforward(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Roll open order value forward by day, with new, repriced, realised and withdrawn amounts."""
    tables = TableCatalog(spark, data_dir)
    return open_revenue.compute_rollforward(tables.dump, tables.updates, options.rules)


def order_status_history(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Incrementally build each order line's status history with validity intervals (SCD Type 2)."""
    store = Store.at(spark, options.output)
    for batch in updates.split_by_export_time(
        TableCatalog(spark, data_dir).updates, N_BATCHES
    ):
        status_history.merge_into_history(batch, store)
    return store.read(status_history.STATUS_HISTORY_TABLE)


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines in each status at the end of each day."""
    return status_history.daily_status_backlog(TableCatalog(spark, data_dir).updates)


def upsert_patient_ledger(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Backfill the ledger with patients billed in earlier months, then merge the reporting month."""
    run = Reconciliation.from_folder(spark, data_dir, options)
    store = Store.at(spark, options.output)
    patient_ledger.update_ledger(run, store)
    return patient_ledger.read_ledger(store, options.period)


def realign_territories(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Upsert revised sheets into the creator lookup, store it, and summarise the reassigned business."""
    tables = TableCatalog(spark, data_dir)
    store = Store.at(spark, options.output)
    old_territories = creator_territories(tables.creators)
    sheet_records = filter_valid_sheet_records(
        parse_sheets(CsvFiles.from_table(tables.lookup_files))
    )
    with store.draft() as draft:
        draft.replace(
            "creator_territories",
            realignment.upsert_territories(old_territories, sheet_records),
        )
    return realignment.summarize_reassigned_business(
        tables.dump, old_territories, store.read("creator_territories")
    )
