"""Reconcile row counts and amounts between the enriched dump and the cohort reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from labledger.functions.dates import timestamp_literal
from labledger.functions.money import count_and_total_aggs, total
from labledger.functions.text import in_list
from labledger.operators.classify import business_line, first_match, payment_type
from labledger.operators.cohorts import classify_cohort
from labledger.operators.columns import union_by_name
from labledger.operators.enrich import parse_order_time
from labledger.operators.joins import join_null_safe
from labledger.plans.reconciliation import Reconciliation

_REPEAT_OUTCOME = "repeat"


def dump_to_report_bridge(run: Reconciliation) -> DataFrame:
    """Aggregate enriched row counts and amounts by outcome: exclusion reason or assigned cohort.

    Every row that passes the filters is first counted under ``repeat``. The distinct rows are then
    subtracted from it and added to their own outcome, leaving only the duplicates in ``repeat``.
    """
    n_rows = col("n_rows")
    amount = col("amount_total")

    def build_adjustment(outcome: Column, sign: int) -> Column:
        values = {
            "outcome": outcome,
            "n_rows": n_rows * sign,
            "amount_total": amount * sign,
        }
        return struct(*(value.alias(name) for name, value in values.items()))

    earlier_month = when(
        col("order_ts") < timestamp_literal(run.period.month_start), "earlier_month"
    )
    billable_outcome = coalesce(
        earlier_month, classify_cohort(run.period.as_of), lit("no_cohort")
    )
    columns = ["order_ts", "status_clean", "amount"]
    billable = run.billable_in(run.period.up_to_cutoff, columns=columns)
    distinct_totals = billable.groupBy(billable_outcome.alias("outcome")).agg(
        *count_and_total_aggs()
    )
    adjustments = array(
        build_adjustment(col("outcome"), 1), build_adjustment(lit(_REPEAT_OUTCOME), -1)
    )
    return (
        union_by_name(
            [
                _summarize_filter_outcomes(run),
                distinct_totals.select(inline(adjustments)),
            ]
        )
        .groupBy("outcome")
        .agg(F.sum(n_rows).alias("n_rows"), total(amount).alias("amount_total"))
        .filter(n_rows > 0)
    )


def _summarize_filter_outcomes(run: Reconciliation) -> DataFrame:
    """Count and total enriched rows by first failed filter, without running the row-level join."""
    order_ts = col("order_ts")
    outcome = first_match(
        [
            (order_ts.isNull(), "no_order_date"),
            (order_ts > timestamp_literal(run.period.cutoff), "after_cutoff"),
            (business_line(run.rules) != "Service", "not_service"),
            (
                ~in_list(payment_type(), run.rules.billable_payment_types),
                "not_billable_payment",
            ),
        ],
        default=_REPEAT_OUTCOME,
    )
    orders = run.dump.withColumn("order_ts", parse_order_time(run.rules))
    outcome_totals = orders.groupBy("physician_name", outcome.alias("outcome")).agg(
        *count_and_total_aggs()
    )
    lookup_counts = run.physicians.groupBy("physician_name").count()
    fan_out = coalesce("count", lit(1))
    return join_null_safe(outcome_totals, lookup_counts, ["physician_name"]).select(
        "outcome",
        *((col(name) * fan_out).alias(name) for name in ("n_rows", "amount_total")),
    )
