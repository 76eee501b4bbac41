"""Assignment of a month's billable orders to the four status cohorts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from labledger.functions.dates import final_date, timestamp_literal
from labledger.operators.classify import first_match
from labledger.operators.columns import with_columns_no_pushdown

ACCESSIONED = "accessioned"
ORDERED = "ordered"
PROBLEM_CASE = "problem_case"
ON_HOLD = "on_hold"

# Maps each cohort to its cleaned statuses.
COHORT_STATUSES = {
    ACCESSIONED: ("Accessioned",),
    ORDERED: ("Ordered", "Collected"),
    PROBLEM_CASE: ("Problem Case",),
    ON_HOLD: ("On-Hold",),
}
COHORTS = tuple(COHORT_STATUSES)

_PASSTHROUGH_COLUMNS = (
    "order_number",
    "patient_name",
    "physician_name",
    "facility_name",
    "accession_status",
    "test_ordered",
    "amount",
    "payment_type",
    "asm",
    "region",
    "order_ts",
)

# "Reported" implies the sample was accessioned, even if that status update never arrived.
REGISTERED_STATUSES = ("Accessioned", "Reported")


def get_cohort_statuses(*cohorts: str) -> list[str]:
    return [status for cohort in cohorts for status in COHORT_STATUSES[cohort]]


def classify_cohort(as_of: date) -> Column:
    """Return the cohort of an enriched order, or null if none matches.

    Open orders count only up to the end of the day before ``as_of``.
    """
    conditions = {
        name: col("status_clean").isin(*statuses)
        for name, statuses in COHORT_STATUSES.items()
    }
    conditions[ORDERED] &= col("order_ts") < timestamp_literal(as_of)
    return first_match([(condition, name) for name, condition in conditions.items()])


def in_cohort(*cohorts: str) -> Column:
    return col("cohort").isin(*cohorts)


def assign_status_cohorts(billable: DataFrame, as_of: date) -> DataFrame:
    """Return the billable orders that have a cohort, with the columns used by reports and audits.

    Accessioned rows also get ``final_ts``, which may be after the cutoff: only the order time
    determines which month an order belongs to.
    """
    final_ts = final_date(col("accession_ts"), col("order_ts"))
    return (
        with_columns_no_pushdown(billable.drop("cohort"), cohort=classify_cohort(as_of))
        .filter(col("cohort").isNotNull())
        .select(
            "cohort",
            *_PASSTHROUGH_COLUMNS,
            when(in_cohort(ACCESSIONED), final_ts).alias("final_ts"),
        )
    )
