"""Atomically publish a month's reports, audit lists and totals."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from labledger.config import DEFAULT_RULES, Period, Rules
from labledger.functions.money import count_and_total_aggs
from labledger.operators.cohorts import ON_HOLD, PROBLEM_CASE
from labledger.operators.columns import union_by_name
from labledger.operators.reports import get_display_headers
from labledger.plans.reconciliation import REPORT_DATASETS, Reconciliation
from labledger.quality.date_checks import ORDER_DATE_CHECKS, unreadable_order_dates
from labledger.schema import AMOUNT_TYPE
from labledger.sources import lookups
from labledger.sources.csv_files import CsvFiles
from labledger.sources.dump import ingest_dump_files
from labledger.storage.store import Transaction, Store

# These reports are omitted from a release when empty.
OPTIONAL_DATASETS = (PROBLEM_CASE, ON_HOLD, "cancelled")
SUMMARY = "revenue_summary"
REJECTED_EXPORTS = "rejected_exports"
REJECTED_SHEETS = "rejected_sheets"

# Write small datasets concurrently with the large ones to use otherwise idle cores.
_MAX_PARALLEL_WRITES = 6

NamedTable = tuple[str, DataFrame]


def reconcile_month(
    dump: DataFrame,
    creators: DataFrame,
    physicians: DataFrame,
    output: Store | str,
    period: Period,
    rules: Rules = DEFAULT_RULES,
    cancelled: DataFrame | None = None,
    fmt: str = "parquet",
) -> Store:
    """Reconcile a month and publish its reports, audit lists and revenue summary.

    The new release replaces the one in ``<output>/current``. If the run fails partway, readers
    still see the previous release and the run can safely be retried.
    """
    run = Reconciliation(dump, creators, physicians, period, rules, cancelled)
    return publish(run, Store.at(dump.sparkSession, output), fmt)


def reconcile_dump_files(
    spark: SparkSession,
    dump_paths: str | Sequence[str],
    creator_paths: str | Sequence[str],
    physician_paths: str | Sequence[str],
    output: Store | str,
    period: Period,
    rules: Rules = DEFAULT_RULES,
    cancelled: DataFrame | None = None,
    fmt: str = "parquet",
) -> Store:
    """Reconcile and publish a month like ``reconcile_month``, from raw exports and territory sheets.

    Invalid files and records do not fail the run. They are published with their rejection reasons
    as ``rejected_exports`` and ``rejected_sheets``, along with ``unreadable_order_dates``.
    """
    ingested = ingest_dump_files(CsvFiles.from_paths(spark, dump_paths))
    sheets = {
        kind: lookups.parse_sheets(lookups.read_sheets(spark, paths, kind))
        for kind, paths in (("creator", creator_paths), ("physician", physician_paths))
    }
    creators, physicians = (
        lookups.records_to_lookup(lookups.filter_valid_sheet_records(parsed), kind)
        for kind, parsed in sheets.items()
    )
    dump = ingested.rows.drop("file_id")
    run = Reconciliation(dump, creators, physicians, period, rules, cancelled)
    quality_tables = {
        REJECTED_EXPORTS: ingested.quarantine,
        REJECTED_SHEETS: union_by_name(map(lookups.rejected_sheets, sheets.values())),
        ORDER_DATE_CHECKS: unreadable_order_dates(ingested, rules),
    }
    return publish(run, Store.at(spark, output), fmt, quality_tables.items())


def publish(
    run: Reconciliation,
    store: Store,
    fmt: str = "parquet",
    extra_tables: Iterable[NamedTable] = (),
) -> Store:
    """Replace the entire contents of ``store`` with the results of ``run`` and ``extra_tables``."""
    with store.release() as txn:
        write_report(
            txn,
            chain(extra_tables, _iter_release_tables(run.shared())),
            fmt,
            OPTIONAL_DATASETS,
        )
        txn.note("cutoff", run.period.cutoff.isoformat())
        txn.note("as_of", run.period.as_of.isoformat())
    return store


def write_report(
    txn: Transaction,
    tables: Iterable[NamedTable],
    fmt: str = "parquet",
    optional: Collection[str] = (),
) -> list[str]:
    """Write ``tables`` in ``txn``, with display headers for CSV; see ``write_tables_concurrently``."""

    def write_table(name: str, df: DataFrame) -> None:
        txn.replace(name, df, fmt, csv_headers=get_display_headers(df.columns))

    return write_tables_concurrently(txn.store.spark, write_table, tables, optional)


def write_tables_concurrently(
    spark: SparkSession,
    write_fn: Callable[[str, DataFrame], None],
    tables: Iterable[NamedTable],
    optional: Collection[str] = (),
) -> list[str]:
    """Write tables concurrently, submitting each as it is yielded, and return the names written.

    Tables named in ``optional`` are skipped if they are empty.
    """

    def write_unless_empty(name: str, df: DataFrame) -> bool:
        if name in optional and df.isEmpty():
            return False
        write_fn(name, df)
        return True

    with ThreadPoolExecutor(_MAX_PARALLEL_WRITES) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(write_unless_empty), name, df
            )
            for name, df in tables
        }
    return [name for name, future in futures.items() if future.result()]


def describe_reports(
    store: Store, datasets: Sequence[str] = REPORT_DATASETS
) -> DataFrame:
    """Return one row per report dataset: whether it was written, its row count and total amount."""
    empty_df = store.spark.range(0).select(lit(None).cast(AMOUNT_TYPE).alias("amount"))
    return union_by_name(
        (store.read(name) if name in store else empty_df).agg(
            lit(name).alias("dataset"),
            lit(dataset_no).alias("dataset_no"),
            lit(name in store).alias("written"),
            *count_and_total_aggs(),
        )
        for dataset_no, name in enumerate(datasets, start=1)
    )


def _iter_release_tables(run: Reconciliation) -> Iterator[NamedTable]:
    """Yield all release tables, starting with the two large ones, which need no shared intermediates."""
    for name in sorted(
        REPORT_DATASETS, key=lambda name: name not in ("raw_dump", "enriched")
    ):
        yield name, run.report(name)
    yield SUMMARY, run.summary
    yield from run.audit_lists.items()
