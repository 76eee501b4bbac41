"""Named queries for revenue, volume and turnaround analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labledger.analytics import (
    bridge,
    month_to_date,
    netting,
    sales,
    sketches,
    trends,
    turnaround,
)
from labledger.config import DEFAULT_OPTIONS, Options
from labledger.operators import audits, revenue
from labledger.operators.cohorts import ACCESSIONED
from labledger.plans.reconciliation import Reconciliation
from labledger.sources.tables import TableCatalog
from labledger.storage.store import Store

_load_reconciliation = Reconciliation.from_folder


def month_to_date_summaries(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the revenue summary for each day of the month, with that day as cutoff and run date."""
    return month_to_date.month_to_date_summaries(
        _load_reconciliation(spark, data_dir, options)
    )


def regional_revenue_summaries(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute a revenue summary per sales region, matching patients only within each region."""
    run = _load_reconciliation(spark, data_dir, options)
    lines = audits.audit_lines(run.audited, ["region"])
    return revenue.revenue_summary(lines, run.cancellations, ["region"])


def deductions_by_patient(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Break down deductions by patient, showing where they exceed the open amount."""
    run = _load_reconciliation(spark, data_dir, options)
    return revenue.deductions_by_patient(
        audits.audit_lines(run.audited), run.cancellations
    )


def netted_open_revenue(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Break down open revenue so that each order has at most one deduction reason."""
    run = _load_reconciliation(spark, data_dir, options)
    return netting.netted_open_revenue(
        audits.audit_lines(run.audited), run.cancellations
    )


def dump_to_report_bridge(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile row counts and amounts between the enriched dump and the cohort reports."""
    return bridge.dump_to_report_bridge(_load_reconciliation(spark, data_dir, options))


def territory_revenue_rollup(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Roll up the month's four cohorts by region, sales manager and payment type, with subtotals."""
    return sales.territory_revenue_rollup(
        _load_reconciliation(spark, data_dir, options).cohorts
    )


def leading_physicians_by_region(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the top ten physicians per region by accessioned revenue for the month."""
    return sales.leading_physicians_by_region(
        _load_reconciliation(spark, data_dir, options).cohort(ACCESSIONED)
    )


def open_order_aging(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Bucket each manager's unfinished orders by age, including months the reports exclude."""
    return sales.open_order_aging(_load_reconciliation(spark, data_dir, options))


def business_mix_by_month(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate monthly volume and value by business line and payment type, billable or not."""
    return trends.business_mix_by_month(
        TableCatalog(spark, data_dir).dump, options.rules
    )


def patient_retention(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute patient retention and billed amounts, grouped by each patient's first month."""
    history = _load_reconciliation(spark, data_dir, options).patient_history(
        options.period.up_to_cutoff
    )
    return trends.patient_retention(history)


def turnaround_by_test(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute exact turnaround percentiles per test, from order to collection to accession."""
    return turnaround.turnaround_by_test(
        TableCatalog(spark, data_dir).dump, options.rules
    )


def approx_turnaround_quantiles(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate the median and tail order-to-accession turnaround per facility."""
    return turnaround.approx_turnaround_quantiles(
        TableCatalog(spark, data_dir).dump, options.rules
    )


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Store a patient sketch per test and month, and estimate distinct patients from them."""
    monthly_sketches = sketches.patient_sketches(
        TableCatalog(spark, data_dir).dump, options.rules
    )
    store = Store.at(spark, options.output)
    with store.draft() as draft:
        draft.replace("patient_sketches", monthly_sketches)
    return sketches.estimate_distinct_patients(store.read("patient_sketches"))


def approx_month_overlap(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate the number of patients shared by each pair of months."""
    return sketches.estimate_month_overlap(
        TableCatalog(spark, data_dir).dump, options.rules
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholders and other very frequent names, which skew the audits and lookups."""
    return sketches.find_frequent_names(TableCatalog(spark, data_dir).dump)
