"""Open revenue without double-counted deductions, as a cross-check on the adjusted total.

The summary's deductions overlap and include accessioned amounts, so its adjusted total
understates expected revenue. This module assigns exactly one outcome to each open row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, stack, when

from labledger.functions.money import total
from labledger.operators import audits
from labledger.operators.classify import first_match
from labledger.operators.cohorts import ACCESSIONED, ORDERED
from labledger.operators.joins import join_lookup
from labledger.storage.scratch import materialize


def netted_open_revenue(lines: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Count and total open rows by first matching outcome; the outcomes cover all open rows.

    ``cancelled``: the patient is on the cancellation list. ``already_accessioned``: an accessioned
    row has the same patient, test and amount. ``surplus_copy``: all but one of the open rows that
    share that key. ``expected``: all other rows, including those with a null patient name.
    """
    n_open = audits.cohort_count_column(ORDERED)
    has_patient_name = isnotnull("patient_name")
    is_accessioned = audits.cohort_count_column(ACCESSIONED) > 0
    outcome_counts = [
        when(has_patient_name & is_accessioned, n_open).alias("already_accessioned"),
        when(has_patient_name & ~is_accessioned, n_open - 1).alias("surplus_copy"),
        when(~has_patient_name, n_open).when(~is_accessioned, 1).alias("expected"),
    ]
    patient_totals = (
        lines.filter(n_open > 0)
        .unpivot(list(audits.PATIENT_AMOUNT_KEY), outcome_counts, "outcome", "n_rows")
        .filter(col("n_rows") > 0)
        .groupBy(*audits.PATIENT_KEY, "outcome")
        .agg(
            F.sum("n_rows").alias("n_ordered"),
            total(col("amount") * col("n_rows")).alias("amount"),
        )
    )
    outcome = when(col("is_cancelled"), "cancelled").otherwise(col("outcome"))
    return (
        audits.with_cancelled_flag(patient_totals, cancellations)
        .groupBy(outcome.alias("outcome"))
        .agg(F.sum(n_open).alias("n_rows"), total().alias("amount_total"))
    )


def doubted_rows(cohorts: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Materialize open row counts (``n_rows``) per order, audit line and deduction ``reason``.

    The reasons are the outcomes of ``netted_open_revenue``, with ``none`` for an expected row.
    Among rows that share an audit line, one row with the smallest order number is the expected one.
    """
    line_key = audits.AUDIT_LINE_KEY
    n_open = audits.cohort_count_column(ORDERED)
    orders = materialize(audits.audit_lines(cohorts, ["order_number"]), "order-lines")
    line_stats = orders.groupBy(*line_key).agg(
        (F.sum(audits.cohort_count_column(ACCESSIONED)) > 0).alias("is_accessioned"),
        F.min("order_number").alias("first_order"),
    )
    cancelled_names = audits.distinct_cancelled_names(cancellations).withColumn(
        "is_listed", lit(True)
    )
    enriched = join_lookup(orders.filter(n_open > 0), line_stats, line_key)
    enriched = join_lookup(
        enriched,
        cancelled_names,
        audits.PATIENT_KEY,
        key_sample=orders.select(*audits.PATIENT_KEY),
    )
    deduction_rules = [
        (col("is_listed"), "cancelled"),
        (col("is_accessioned"), "already_accessioned"),
    ]
    reason = first_match(
        [(isnull("patient_name"), "none"), *deduction_rules], default="surplus_copy"
    )
    is_first_order = col("order_number").eqNullSafe(col("first_order"))
    n_expected = ((reason == "surplus_copy") & is_first_order).cast("long")
    reason_counts = stack(lit(2), reason, n_open - n_expected, lit("none"), n_expected)
    classified = enriched.select(
        "order_number", *line_key, reason_counts.alias("reason", "n_rows")
    )
    return materialize(classified.filter("n_rows > 0"), "doubted-rows")
