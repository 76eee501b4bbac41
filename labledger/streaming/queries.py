"""Named queries that replay a stored table through a streaming job and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labledger.config import DEFAULT_OPTIONS, Options, TimeRange
from labledger.plans.reconciliation import Reconciliation
from labledger.sources.tables import TableCatalog
from labledger.storage.store import Store
from labledger.streaming import orders, overdue, revenue, updates
from labledger.streaming.inputs import replay


def stream_dump_folder(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Ingest CSV exports as they arrive and maintain a table of their distinct order rows."""
    store = Store.at(spark, options.output)
    files_path = TableCatalog(spark, data_dir).path("dump_files")
    replay(
        files_path,
        store,
        lambda stream_df: orders.collect_exported_rows(stream_df, store),
    )
    return orders.exported_rows(store)


def stream_billable_orders(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Classify, enrich and deduplicate orders as they arrive, appending the billable ones."""
    store = Store.at(spark, options.output)
    recon = Reconciliation.from_folder(spark, data_dir, options)
    dump_path = TableCatalog(spark, data_dir).path("order_dump")
    replay(
        dump_path,
        store,
        lambda stream_df: orders.collect_billable_orders(recon.on(stream_df), store),
    )
    return store.read(orders.BILLABLE_ORDERS)


def stream_patient_alerts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Flag overlapping, duplicate and cancelled patients as the month's orders arrive."""
    store = Store.at(spark, options.output)
    recon = Reconciliation.from_folder(spark, data_dir, options)
    dump_path = TableCatalog(spark, data_dir).path("order_dump")
    replay(
        dump_path,
        store,
        lambda stream_df: orders.flag_patients(recon.on(stream_df), store),
    )
    return orders.patient_alerts(store)


def stream_revenue_summary(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Incrementally update the month's adjusted revenue as order statuses and amounts change."""
    store = Store.at(spark, options.output)
    recon = Reconciliation.from_folder(spark, data_dir, options)
    updates_path = TableCatalog(spark, data_dir).path("order_updates")
    replay(
        updates_path,
        store,
        lambda stream_df: revenue.track_revenue(recon, stream_df, store),
    )
    return store.read(revenue.REVENUE_SUMMARY)


def stream_latest_status(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Track each order line's latest status, handling late, duplicate and out-of-order updates."""
    store = Store.at(spark, options.output)
    updates_path = TableCatalog(spark, data_dir).path("order_updates")
    replay(
        updates_path,
        store,
        lambda stream_df: updates.track_latest_status(stream_df, store),
    )
    return store.read(updates.LATEST_STATUS)


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate status change counts and amounts by hour, routing late updates to a side table."""
    store = Store.at(spark, options.output)
    updates_path = TableCatalog(spark, data_dir).path("order_updates")
    replay(
        updates_path,
        store,
        lambda stream_df: updates.count_hourly_activity(stream_df, store),
    )
    return store.read(updates.HOURLY_ACTIVITY)


def stream_overdue_samples(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Raise an alert for every collected sample that is not accessioned within 72 hours."""
    store = Store.at(spark, options.output)
    updates_path = TableCatalog(spark, data_dir).path("order_updates")
    replay(
        updates_path, store, lambda stream_df: overdue.watch_samples(stream_df, store)
    )
    return store.read(overdue.OVERDUE_SAMPLES)


def stream_returning_patients(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Match incoming new orders to patients billed up to the end of the reporting month."""
    store = Store.at(spark, options.output)
    recon = Reconciliation.from_folder(spark, data_dir, options)
    history_df = recon.patient_history(TimeRange.before(recon.period.next_month_start))
    replay(
        TableCatalog(spark, data_dir).path("order_updates"),
        store,
        lambda stream_df: updates.match_returning_patients(
            stream_df, recon.dump, history_df, store
        ),
    )
    return store.read(updates.RETURNING_PATIENTS)
