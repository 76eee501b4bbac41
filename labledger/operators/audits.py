"""Audits for overlapping, duplicate, cancelled and repeat patients.

Patients are matched by exact name only. An *audit line* is a distinct combination of patient,
test and amount. Every audit starts from those lines, which are aggregated before any shuffle,
and none uses a window, so skew from a placeholder name with a third of the rows is harmless.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from labledger.operators.cohorts import ACCESSIONED, ORDERED, in_cohort
from labledger.operators.columns import union_by_name
from labledger.operators.joins import semi_join

PATIENT_KEY = ("patient_name",)
AUDIT_LINE_KEY = ("patient_name", "test_ordered", "amount")
PATIENT_AMOUNT_KEY = ("patient_name", "amount")
AUDITED_COHORTS = (ACCESSIONED, ORDERED)
AUDIT_NAMES = (
    "matched_patient_lines",
    "ordered_duplicates",
    "accessioned_duplicates",
    "cancelled_in_ordered",
    "repeat_patients",
    "repeat_in_accessioned",
    "repeat_in_ordered",
)


def cohort_count_column(cohort: str) -> Column:
    """Return the row count column for ``cohort`` in audit lines and patient counts."""
    return col(f"n_{cohort}")


def count_cohort_rows() -> list[Column]:
    """Return aggregates that count cohort rows as ``n_accessioned`` and ``n_ordered``."""
    return [count_if(in_cohort(name)).alias(f"n_{name}") for name in AUDITED_COHORTS]


def sum_cohort_counts() -> list[Column]:
    """Return aggregates that sum ``n_accessioned`` and ``n_ordered``."""
    return [
        F.sum(cohort_count_column(name)).alias(f"n_{name}") for name in AUDITED_COHORTS
    ]


def is_matched() -> Column:
    """Whether a patient's counts show both an accessioned and an open order."""
    return (
        _has_patient_name()
        & (cohort_count_column(ACCESSIONED) > 0)
        & (cohort_count_column(ORDERED) > 0)
    )


def is_duplicate(cohort: str) -> Column:
    """Whether a patient's counts show more than one row in ``cohort``."""
    return _has_patient_name() & (cohort_count_column(cohort) > 1)


def audit_lines(cohorts: DataFrame, scope_keys: Sequence[str] = ()) -> DataFrame:
    """Return the audit lines per ``scope_keys`` group, with accessioned and open row counts."""
    audited = cohorts.filter(in_cohort(*AUDITED_COHORTS))
    return audited.groupBy(*scope_keys, *AUDIT_LINE_KEY).agg(*count_cohort_rows())


def find_common_patients(lines: DataFrame) -> DataFrame:
    """Return the names of patients with both an accessioned and an open order."""
    return _count_by_patient(lines).filter(is_matched()).select(*PATIENT_KEY)


def matched_patient_lines(lines: DataFrame) -> DataFrame:
    """Return all audit lines of patients who appear in both cohorts."""
    return semi_join(
        lines.select(*AUDIT_LINE_KEY), find_common_patients(lines), PATIENT_KEY
    )


def find_duplicate_lines(lines: DataFrame, cohort: str) -> DataFrame:
    """Return all lines in ``cohort`` for patients with multiple rows in that cohort.

    Rows are counted, not lines, so two orders of one test at one price flag a single line.
    """
    duplicates = _count_by_patient(lines).filter(is_duplicate(cohort))
    return semi_join(
        _filter_cohort_lines(lines, cohort).select(*AUDIT_LINE_KEY),
        duplicates,
        PATIENT_KEY,
    )


def distinct_cancelled_names(cancelled: DataFrame) -> DataFrame:
    """Return the distinct non-null patient names on a cancellation list."""
    return cancelled.select(*PATIENT_KEY).filter(_has_patient_name()).distinct()


def with_cancelled_flag(patients: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Add ``is_cancelled`` to patient counts, true for cancelled patients with an open order."""
    cancelled_names = distinct_cancelled_names(cancelled).withColumn(
        "_listed", lit(True)
    )
    is_cancelled = col("_listed").isNotNull() & (cohort_count_column(ORDERED) > 0)
    joined = patients.join(cancelled_names, list(PATIENT_KEY), "left")
    return joined.withColumn("is_cancelled", is_cancelled).drop("_listed")


def cancelled_in_ordered(lines: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Return the distinct open order amounts of patients on the cancellation list."""
    return get_patient_amounts(
        _filter_cohort_lines(lines, ORDERED), distinct_cancelled_names(cancelled)
    )


def repeat_patients(
    current: DataFrame, prior: DataFrame, key_sample: DataFrame | None = None
) -> DataFrame:
    """Return the distinct prior amounts of patients who are also billed in ``current``.

    Unlike in the other audits, all rows with a null name count as one patient.
    """
    return get_patient_amounts(prior, current, key_sample)


def get_repeat_patient_amounts(
    lines: DataFrame, cohort: str, repeats: DataFrame
) -> DataFrame:
    """Return the distinct current amounts in ``cohort`` for repeat patients."""
    return get_patient_amounts(_filter_cohort_lines(lines, cohort), repeats)


def get_patient_amounts(
    df: DataFrame, patients: DataFrame, key_sample: DataFrame | None = None
) -> DataFrame:
    """Return the distinct (patient, amount) pairs in ``df`` for the names in ``patients``."""
    return semi_join(
        df.select(*PATIENT_AMOUNT_KEY), patients, PATIENT_KEY, key_sample
    ).distinct()


def count_audit_findings(audits: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows per audit. The result has no patient names, so it is safe to log or email."""
    counts = [
        findings.agg(lit(name).alias("audit_name"), count("*").alias("n_rows"))
        for name, findings in audits.items()
    ]
    return union_by_name(counts).withColumn("is_clean", col("n_rows") == 0)


def _has_patient_name() -> Column:
    return col("patient_name").isNotNull()


def _filter_cohort_lines(lines: DataFrame, cohort: str) -> DataFrame:
    return lines.filter(cohort_count_column(cohort) > 0)


def _count_by_patient(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*PATIENT_KEY).agg(*sum_cohort_counts())
