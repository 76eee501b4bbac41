"""Revenue totals and deductions from open revenue.

The three deductions overlap and are neither netted nor capped: one order can be deducted as
matched, as cancelled and as duplicate, so the adjusted total can be negative.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, sum_distinct, when

from labledger.functions.money import format_currency, coalesce_to_zero, total
from labledger.operators import audits
from labledger.operators.cohorts import ORDERED
from labledger.operators.columns import union_by_name

GROSS_TOTALS = ("accessioned_total", "ordered_total")
# Maps each deduction column to the patient flag that triggers it.
DEDUCTION_FLAGS = {
    "matched_total": "is_matched",
    "cancelled_total": "is_cancelled",
    "duplicates_total": "is_duplicate",
}
BASE_TOTALS = (*GROSS_TOTALS, *DEDUCTION_FLAGS)
MEASURES = (*BASE_TOTALS, "deductions", "adjusted_total")


def sum_gross_totals() -> list[Column]:
    """Return aggregate expressions for the two gross totals, weighting audit lines by row count."""
    return [
        total(col("amount") * audits.cohort_count_column(cohort)).alias(
            f"{cohort}_total"
        )
        for cohort in audits.AUDITED_COHORTS
    ]


def compute_patient_totals(
    lines: DataFrame, cancelled: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute gross totals, deduction flags and deductions per ``group_cols`` and patient.

    A deduction applies to all of a patient's lines or none, so each is summed for every patient
    and kept only where its flag is set. This needs one aggregation and no join back to the lines.
    """
    is_open = audits.cohort_count_column(ORDERED) > 0
    patient_totals = lines.groupBy(*group_cols, *audits.PATIENT_KEY).agg(
        *audits.sum_cohort_counts(),
        *sum_gross_totals(),
        total().alias("matched_total"),
        sum_distinct(when(is_open, col("amount"))).alias("cancelled_total"),
        total(where=is_open).alias("duplicates_total"),
    )
    return apply_deduction_flags(patient_totals, cancelled)


def apply_deduction_flags(patient_totals: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Add the deduction flags for each patient and zero any deduction whose flag is not set."""
    flagged = audits.with_cancelled_flag(patient_totals, cancelled).withColumns(
        {
            "is_matched": audits.is_matched(),
            "is_duplicate": audits.is_duplicate(ORDERED),
        }
    )
    return flagged.withColumns(
        {
            name: coalesce_to_zero(when(col(flag), col(name)))
            for name, flag in DEDUCTION_FLAGS.items()
        }
    )


def revenue_summary(
    lines: DataFrame, cancelled: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the seven revenue measures as a single row, or one row per ``group_cols`` group."""
    patient_totals = compute_patient_totals(lines, cancelled, group_cols)
    totals = patient_totals.groupBy(*group_cols).agg(
        *(total(name).alias(name) for name in BASE_TOTALS)
    )
    return with_adjusted_total(totals)


def with_adjusted_total(totals: DataFrame) -> DataFrame:
    """Add ``deductions`` and ``adjusted_total``, the open revenue net of deductions."""
    deductions = sum(map(col, DEDUCTION_FLAGS))
    return totals.withColumns(
        {
            "deductions": coalesce_to_zero(deductions),
            "adjusted_total": coalesce_to_zero(col("ordered_total") - deductions),
        }
    )


def deductions_by_patient(lines: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Return the deductions and adjusted total for each patient with a deduction flag set."""
    n_reasons = sum(col(flag).cast("int") for flag in DEDUCTION_FLAGS.values())
    patient_totals = with_adjusted_total(compute_patient_totals(lines, cancelled))
    return patient_totals.filter(n_reasons > 0).select(
        *audits.PATIENT_KEY,
        "ordered_total",
        *DEDUCTION_FLAGS,
        n_reasons.alias("n_reasons"),
        "adjusted_total",
    )


def compute_amount_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``name`` and ``total`` amount."""
    totals = [
        df.agg(lit(name).alias("name"), total().alias("total"))
        for name, df in tables.items()
    ]
    return union_by_name(totals)


def revenue_statement(summary: DataFrame) -> DataFrame:
    """Unpivot a one-row summary into six numbered line items, with amounts formatted in rupees."""
    line_items = [
        struct(lit(line_no), lit(name), col(name)).cast(
            "struct<line_no: int, measure: string, total: decimal(28, 2)>"
        )
        for line_no, name in enumerate([*BASE_TOTALS, "adjusted_total"], start=1)
    ]
    statement = summary.select(inline(array(*line_items)))
    return statement.withColumn("total_text", format_currency(col("total")))
