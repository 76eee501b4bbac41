"""Month-to-date revenue summaries for every day of the month, computed in a single pass."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, lag, lit, make_date, zeroifnull

from labledger.config import Period
from labledger.functions.money import coalesce_to_zero
from labledger.operators import audits, revenue
from labledger.operators.cohorts import ORDERED, in_cohort
from labledger.operators.columns import union_by_name
from labledger.plans.reconciliation import Reconciliation
from labledger.storage.scratch import materialize

_CUMULATIVE_COLUMNS = ("n_accessioned", "n_ordered", *revenue.BASE_TOTALS)


def month_to_date_summaries(run: Reconciliation) -> DataFrame:
    """Return one summary per day of the run's month, using that day as cutoff and as-of date.

    To avoid replicating rows for every day, this computes each patient's running totals only on
    the days they change, then sums the deltas. Each window partition has at most one row per day.
    """
    year = run.period.year
    month = run.period.month
    n_days = run.period.days_in_month
    cohorts = replace(
        run, period=Period(year, month, n_days, date(year, month, n_days))
    ).audited
    # An open order is counted starting the day after it was placed.
    effective_day = day(col("order_ts").cast("date")) + in_cohort(ORDERED).cast("int")
    lines = audits.audit_lines(cohorts.withColumn("day", effective_day), ["day"])

    patient_window = Window.partitionBy(*audits.PATIENT_KEY).orderBy("day")
    running_totals = _compute_daily_increments(
        materialize(lines, "daily-lines")
    ).withColumns(
        {
            name: zeroifnull(F.sum(name).over(patient_window))
            for name in _CUMULATIVE_COLUMNS
        }
    )
    deltas = revenue.apply_deduction_flags(running_totals, run.cancellations).select(
        "day",
        *(
            (col(c) - coalesce_to_zero(lag(c).over(patient_window))).alias(c)
            for c in revenue.BASE_TOTALS
        ),
    )

    date_spine = lines.sparkSession.range(1, n_days + 1).select(
        col("id").cast("int").alias("day")
    )
    daily = union_by_name([deltas, date_spine]).groupBy("day")
    daily = daily.agg(*(F.sum(name).alias(name) for name in revenue.BASE_TOTALS))
    return revenue.with_adjusted_total(
        daily.select(
            make_date(lit(year), lit(month), "day").alias("run_date"),
            *(
                coalesce_to_zero(F.sum(c).over(Window.orderBy("day"))).alias(c)
                for c in revenue.BASE_TOTALS
            ),
        )
    )


def _compute_daily_increments(lines: DataFrame) -> DataFrame:
    """Compute per-patient daily increments of row counts, gross totals and candidate deductions."""
    open_lines = lines.filter(audits.cohort_count_column(ORDERED) > 0)

    def select_first_occurrences(
        df: DataFrame, dedup_keys: tuple[str, ...], name: str
    ) -> DataFrame:
        first_seen = df.groupBy(*dedup_keys).agg(F.min("day").alias("day"))
        return first_seen.select(*audits.PATIENT_KEY, "day", col("amount").alias(name))

    grouped_lines = lines.groupBy(*audits.PATIENT_KEY, "day")
    increments = [
        grouped_lines.agg(*audits.sum_cohort_counts(), *revenue.sum_gross_totals()),
        select_first_occurrences(lines, audits.AUDIT_LINE_KEY, "matched_total"),
        select_first_occurrences(
            open_lines, audits.PATIENT_AMOUNT_KEY, "cancelled_total"
        ),
        select_first_occurrences(open_lines, audits.AUDIT_LINE_KEY, "duplicates_total"),
    ]
    by_patient_and_day = union_by_name(increments).groupBy(*audits.PATIENT_KEY, "day")
    return by_patient_and_day.agg(
        *(F.sum(name).alias(name) for name in _CUMULATIVE_COLUMNS)
    )
