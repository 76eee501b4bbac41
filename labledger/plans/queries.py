"""Named queries for the monthly run: orders, cohorts, audits, totals and publishing."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from labledger.config import DEFAULT_OPTIONS, Options
from labledger.operators import audits, revenue
from labledger.operators.cohorts import (
    ACCESSIONED,
    COHORTS,
    ON_HOLD,
    ORDERED,
    PROBLEM_CASE,
)
from labledger.plans import backfill, publish, regional, sheets
from labledger.plans.reconciliation import REPORT_DATASETS, Reconciliation
from labledger.sources.tables import TableCatalog
from labledger.storage.scratch import new_scratch_path
from labledger.storage.store import Store

_load_run = Reconciliation.from_folder


def billable_orders(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the distinct billable service orders for all months up to the cutoff."""
    return _load_run(spark, data_dir, options).billable


def current_month_orders(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the billable orders for the reporting month, regardless of status."""
    return _load_run(spark, data_dir, options).current_month


def prior_month_orders(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the billable orders for all prior months, regardless of status."""
    return _load_run(spark, data_dir, options).prior_months


def status_cohorts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Classify the month's billable orders as accessioned, ordered, problem case or on hold."""
    return _load_run(spark, data_dir, options).cohorts


def accessioned_orders(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the month's orders whose sample the lab has registered, with the accession time."""
    return _load_run(spark, data_dir, options).cohort(ACCESSIONED)


def open_orders(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the month's orders placed before the as-of date and not yet accessioned."""
    return _load_run(spark, data_dir, options).cohort(ORDERED).drop("final_ts")


def problem_case_orders(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the month's orders that are marked as problem cases."""
    return _load_run(spark, data_dir, options).cohort(PROBLEM_CASE).drop("final_ts")


def on_hold_orders(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the month's on-hold orders."""
    return _load_run(spark, data_dir, options).cohort(ON_HOLD).drop("final_ts")


def report_accessioned(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the monthly report of accessioned orders."""
    return _load_run(spark, data_dir, options).report(ACCESSIONED)


def report_ordered(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the monthly report of open orders, before deductions."""
    return _load_run(spark, data_dir, options).report(ORDERED)


def report_problem_case(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the monthly report of problem cases."""
    return _load_run(spark, data_dir, options).report(PROBLEM_CASE)


def report_on_hold(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the monthly report of on-hold orders."""
    return _load_run(spark, data_dir, options).report(ON_HOLD)


def report_enriched(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write and return the full enriched export, unfiltered and with formatted dates."""
    store = Store.at(spark, options.output)
    with store.draft() as txn:
        txn.replace("enriched", _load_run(spark, data_dir, options).report("enriched"))
    return store.read("enriched")


def common_patients(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return patients who have both an accessioned and an open order this month."""
    return audits.find_common_patients(
        audits.audit_lines(_load_run(spark, data_dir, options).audited)
    )


def matched_patient_lines(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return tests and amounts for patients in both cohorts; deducted from open revenue."""
    return _load_run(spark, data_dir, options).matched_patient_lines


def ordered_duplicates(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return tests and amounts for patients with multiple open rows; deducted from open revenue."""
    return _load_run(spark, data_dir, options).ordered_duplicates


def accessioned_duplicates(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return tests and amounts for patients with multiple accessioned rows; never deducted."""
    return _load_run(spark, data_dir, options).accessioned_duplicates


def cancelled_in_ordered(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return open amounts for patients on the cancellation list; deducted from open revenue."""
    return _load_run(spark, data_dir, options).cancelled_in_ordered


def repeat_patients(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return patients billed both this month and in a prior month, with their prior amounts."""
    return _load_run(spark, data_dir, options).repeat_patients


def repeat_in_accessioned(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return this month's accessioned amounts for patients billed in a prior month."""
    return _load_run(spark, data_dir, options).repeat_in_accessioned


def repeat_in_ordered(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return this month's open amounts for patients billed in a prior month."""
    return _load_run(spark, data_dir, options).repeat_in_ordered


def audit_findings(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Run all seven patient audits and report which ones have findings."""
    return audits.count_audit_findings(
        _load_run(spark, data_dir, options).shared().audit_lists
    )


def amount_totals(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the total amount for each of the two audited cohorts and three deduction lists."""
    run = _load_run(spark, data_dir, options).shared()
    return revenue.compute_amount_totals(
        {
            "accessioned": run.cohort(ACCESSIONED),
            "ordered": run.cohort(ORDERED),
            "matched": run.matched_patient_lines,
            "cancelled": run.cancelled_in_ordered,
            "duplicates": run.ordered_duplicates,
        }
    )


def revenue_summary(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the month's accessioned revenue, and its open revenue before and after deductions."""
    return _load_run(spark, data_dir, options).summary


def revenue_statement(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the month's totals as a six-line statement in rupees."""
    return revenue.revenue_statement(revenue_summary(spark, data_dir, options))


def write_report(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write the four cohort reports as CSV for spreadsheet users and return per-report statistics."""
    run = _load_run(spark, data_dir, options).shared()
    tables = [(name, run.report(name)) for name in COHORTS]
    store = Store.at(spark, options.output)
    with store.release() as txn:
        publish.write_report(txn, tables, "csv", publish.OPTIONAL_DATASETS)
    return publish.describe_reports(store, COHORTS)


def reconcile_month(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile the month, publish reports, audits and totals, and return per-report statistics."""
    store = publish.publish(
        _load_run(spark, data_dir, options), Store.at(spark, options.output)
    )
    return publish.describe_reports(store)


def reconcile_dump_files(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile and publish the month from raw exports and territory sheets, and return its totals."""
    catalog = TableCatalog(spark, data_dir)
    store = publish.reconcile_dump_files(
        spark,
        dump_paths=catalog.path("dump_files"),
        creator_paths=catalog.path("lookup_files"),
        physician_paths=catalog.path("lookup_files"),
        output=Store.at(spark, options.output),
        period=options.period,
        rules=options.rules,
        cancelled=catalog.cancelled,
    )
    return store.read(publish.SUMMARY)


def republish_reports(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    rerun_day: int = 5,
) -> DataFrame:
    """Simulate recovery from a failure partway through replacing a release.

    The month is published, then rerun as of ``rerun_day`` without cancellations. The rerun is
    abandoned uncommitted after two datasets and retried. Each attempt opens the store from its
    path, as a new process would. The result describes the final release and matches that of an
    uninterrupted run; the first release and the abandoned attempt are archived.
    """
    run = _load_run(spark, data_dir, options)
    output_path = publish.publish(run, Store.at(spark, options.output)).root.path

    as_of = date(run.period.year, run.period.month, rerun_day)
    period = replace(run.period, cutoff_day=rerun_day, as_of=as_of)
    rerun = replace(run, period=period, cancelled=None).shared()
    uncommitted_txn = Store(spark, output_path).draft()
    publish.write_report(
        uncommitted_txn, [(name, rerun.report(name)) for name in COHORTS[:2]]
    )

    return publish.describe_reports(publish.publish(rerun, Store(spark, output_path)))


def publish_reader_reports(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish the reports as CSV sheets at fixed paths and return per-column statistics."""
    run = _load_run(spark, data_dir, options).shared()
    output_path = options.output or new_scratch_path(spark, "sheets")
    sheets.publish_sheets(
        spark, {name: run.report(name) for name in REPORT_DATASETS}, output_path
    )
    return sheets.describe_sheets(spark, output_path)


def regional_report_folders(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish the cohort reports partitioned by region and return per-partition statistics."""
    store = Store.at(spark, options.output)
    regional.publish_by_region(status_cohorts(spark, data_dir, options), store)
    return regional.describe_regions(store)


def backfill_monthly_summaries(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Backfill and return the revenue summaries for all months in one resumable run."""
    store = Store.at(spark, options.output)
    backfill.backfill(_load_run(spark, data_dir, options), store)
    return store.read(backfill.MONTHLY_SUMMARIES).drop("as_of")
