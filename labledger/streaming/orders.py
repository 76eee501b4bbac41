"""Streaming jobs for incoming order rows and export files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from labledger.operators import audits, enrich
from labledger.operators.cohorts import (
    ACCESSIONED,
    ORDERED,
    assign_status_cohorts,
    get_cohort_statuses,
)
from labledger.operators.dedup import row_digest
from labledger.plans.reconciliation import Reconciliation
from labledger.schema import DUMP_COLUMNS
from labledger.sources import dump
from labledger.sources.csv_files import (
    CsvFiles,
    derive_file_id,
    is_data_record,
    list_files,
)
from labledger.storage.scratch import materialize
from labledger.storage.store import Transaction, Store
from labledger.streaming.inputs import deduplicate_stream, read_csv_file_stream
from labledger.streaming.sink import start_stream

BILLABLE_ORDERS = "billable_orders"
PATIENT_FLAGS = "patient_flags"
EXPORTED_ROWS = "exported_rows"
QUARANTINE = "quarantine"


def collect_billable_orders(
    recon: Reconciliation, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated billable orders to a table. ``recon.dump`` must be a stream."""
    deduped_df = _deduplicate_by_digest(
        enrich.filter_billable_rows(recon.dump, recon.period.up_to_cutoff, recon.rules)
    )
    billable_df = _enrich_new_orders(deduped_df, recon)

    def append_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(BILLABLE_ORDERS, batch_df)

    return start_stream(
        billable_df, store, append_batch, interval=interval, reads_once=True
    )


def flag_patients(
    recon: Reconciliation, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert the month's row counts and audit flags per patient. ``recon.dump`` must be a stream."""
    named_orders_df = recon.dump.filter(isnotnull("patient_name"))
    month = recon.period.month_to_cutoff
    statuses = get_cohort_statuses(*audits.AUDITED_COHORTS)
    deduped_df = _deduplicate_by_digest(
        enrich.filter_billable_rows(named_orders_df, month, recon.rules, statuses)
    )
    cohorts_df = assign_status_cohorts(
        _enrich_new_orders(deduped_df, recon), recon.period.as_of
    )
    counts_df = cohorts_df.groupBy(*audits.PATIENT_KEY).agg(*audits.count_cohort_rows())
    flag_cols = {
        "is_matched": audits.is_matched(),
        "is_duplicate": audits.is_duplicate(ACCESSIONED) | audits.is_duplicate(ORDERED),
    }

    def upsert_batch(batch_df: DataFrame, txn: Transaction) -> None:
        patients_df = audits.with_cancelled_flag(
            batch_df.withColumns(flag_cols), recon.cancellations
        )
        txn.upsert(PATIENT_FLAGS, patients_df, audits.PATIENT_KEY)

    return start_stream(
        counts_df, store, upsert_batch, "update", interval, reads_once=True
    )


def patient_alerts(store: Store) -> DataFrame:
    """Return the patients with at least one flag set by ``flag_patients``."""
    return store.read(PATIENT_FLAGS).filter(
        "is_matched OR is_duplicate OR is_cancelled"
    )


def ingest_export_folder(
    folder: str, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Ingest CSV files as they arrive in ``folder``. See ``collect_exported_rows``."""

    def open_files(batch_df: DataFrame) -> CsvFiles:
        # Spark skips zero-byte files, so pick them up from the directory listing.
        empty_files_df = (
            list_files(store.spark, [folder])
            .filter("size = 0")
            .select(derive_file_id(), "*")
        )
        if QUARANTINE in store:
            quarantined_df = store.read(QUARANTINE).filter(~is_data_record())
            empty_files_df = empty_files_df.join(
                quarantined_df, "file_name", "left_anti"
            )
        return CsvFiles.from_listing(
            materialize(batch_df.unionByName(empty_files_df), "listing")
        )

    return _start_export_stream(
        read_csv_file_stream(store.spark, folder), open_files, store, interval
    )


def collect_exported_rows(
    files_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Ingest order rows from a stream of CSV file contents and quarantine invalid input.

    Each micro-batch appends its distinct rows with their first file ID and file count, without
    reading previously stored rows. ``exported_rows`` aggregates across micro-batches.
    """
    return _start_export_stream(files_df, CsvFiles.from_table, store, interval)


def exported_rows(store: Store) -> DataFrame:
    """Return each distinct row with its first file ID and the number of files containing it."""
    agg_exprs = F.min("first_file_id").alias("first_file_id"), F.sum("n_files").alias(
        "n_files"
    )
    return store.read(EXPORTED_ROWS).groupBy(*DUMP_COLUMNS).agg(*agg_exprs)


def _start_export_stream(
    files_df: DataFrame,
    open_files: Callable[[DataFrame], CsvFiles],
    store: Store,
    interval: str | None,
) -> StreamingQuery:
    def append_batch(batch_df: DataFrame, txn: Transaction) -> None:
        parsed_df = materialize(
            dump.parse_records(open_files(batch_df)), "parsed-exports"
        )
        first_file_id = F.min("file_id").alias("first_file_id")
        n_files = count_distinct("file_id", "file_name").alias("n_files")
        deduped_df = (
            dump.filter_valid_records(parsed_df)
            .groupBy(*DUMP_COLUMNS)
            .agg(first_file_id, n_files)
        )
        txn.append(EXPORTED_ROWS, deduped_df)
        txn.append(QUARANTINE, dump.get_rejected_records(parsed_df))

    _migrate_quarantine_schema(store)
    return start_stream(files_df, store, append_batch, interval=interval)


def _migrate_quarantine_schema(store: Store) -> None:
    """Add ``line_offset`` to a quarantine table that lacks it, so that its stream can resume."""
    if (
        QUARANTINE in store
        and "line_offset" not in (quarantine_df := store.read(QUARANTINE)).columns
    ):
        with store.draft() as txn:
            txn.replace(
                QUARANTINE, quarantine_df.withColumn("line_offset", lit(0).cast("long"))
            )


def _deduplicate_by_digest(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, keeping only a digest of each row in state."""
    hashed_df = stream_df.withColumn("_digest", row_digest(stream_df.columns))
    return deduplicate_stream(hashed_df, "_digest").drop("_digest")


def _enrich_new_orders(orders_df: DataFrame, recon: Reconciliation) -> DataFrame:
    return enrich.enrich_distinct(
        orders_df, recon.creators, recon.physicians, recon.rules
    )
