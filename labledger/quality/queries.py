"""Named queries for the dump, billing and lookup data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labledger.config import DEFAULT_OPTIONS, Options
from labledger.operators import enrich
from labledger.operators.cohorts import ORDERED
from labledger.plans.reconciliation import Reconciliation
from labledger.quality import billing_checks, date_checks, dump_checks, lookup_checks
from labledger.sources.csv_files import CsvFiles
from labledger.sources.dump import ingest_dump_files
from labledger.sources.tables import TableCatalog
from labledger.storage.store import Store


def profile_dump_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, distinct values and lengths for every dump column."""
    return dump_checks.profile_columns(TableCatalog(spark, data_dir).dump)


def quarantine_suspect_orders(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write valid and suspect rows separately, and return the suspect rows with failure reasons."""
    store = Store.at(spark, options.output)
    dump_checks.quarantine_suspect_orders(
        TableCatalog(spark, data_dir).dump, store, options.rules
    )
    return store.read(dump_checks.SUSPECT_ORDERS)


def unreadable_order_dates(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write and report each export's missing or unparseable order dates and the amount affected."""
    ingested = ingest_dump_files(
        CsvFiles.from_table(TableCatalog(spark, data_dir).dump_files)
    )
    store = Store.at(spark, options.output)
    table_name = date_checks.ORDER_DATE_CHECKS
    with store.draft() as draft:
        draft.replace(
            table_name, date_checks.unreadable_order_dates(ingested, options.rules)
        )
    date_checks.print_date_findings(store.read(table_name))
    return store.read(table_name)


def order_number_conflicts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return order numbers that are used for more than one patient or order time."""
    return dump_checks.order_number_conflicts(
        TableCatalog(spark, data_dir).dump, options.rules
    )


def rule_change_impact(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the rows and amounts that would be reclassified if rules ignored case and padding."""
    return dump_checks.compute_rule_change_impact(
        TableCatalog(spark, data_dir).dump, options.rules
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows priced far from the median for their test and payment type."""
    return billing_checks.find_price_outliers(TableCatalog(spark, data_dir).dump)


def repeat_test_orders(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find possible duplicate billing: the same test reordered for a patient within 30 days."""
    return billing_checks.repeat_test_orders(
        TableCatalog(spark, data_dir).dump, options.rules
    )


def missed_cancellations(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Summarize open orders whose patient name differs from a cancellation in case or spacing only."""
    reconciliation = Reconciliation.from_folder(spark, data_dir, options)
    return billing_checks.missed_cancellations(
        reconciliation.cohort(ORDERED), reconciliation.cancellations
    )


def audit_sample(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Draw a deterministic sample of billed orders, with probability proportional to amount."""
    return billing_checks.draw_audit_sample(
        _load_billable_rows(TableCatalog(spark, data_dir), options)
    )


def first_lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per key in both lookups, with counts that reveal conflicting rows."""
    tables = TableCatalog(spark, data_dir)
    return lookup_checks.first_lookup_rows(tables.creators, tables.physicians)


def fanout_overcount(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the revenue overcounted because a physician has conflicting territories."""
    tables = TableCatalog(spark, data_dir)
    billed = _load_billable_rows(tables, options)
    return lookup_checks.fanout_overcount(billed, tables.creators, tables.physicians)


def unmapped_territory_keys(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the creators and physicians whose billed orders have no sales manager or region."""
    reconciliation = Reconciliation.from_folder(spark, data_dir, options)
    return lookup_checks.unmapped_territory_keys(
        reconciliation.billable, reconciliation.creators, reconciliation.physicians
    )


def territory_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders that the creator and physician lookups map to different regions."""
    tables = TableCatalog(spark, data_dir)
    return lookup_checks.territory_disagreements(
        tables.dump, tables.creators, tables.physicians
    )


def _load_billable_rows(tables: TableCatalog, options: Options) -> DataFrame:
    return enrich.filter_billable_rows(
        tables.dump, options.period.up_to_cutoff, options.rules
    )
