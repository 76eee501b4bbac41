"""Impact of later updates on open orders and their value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from labledger.analytics.netting import doubted_rows
from labledger.config import DEFAULT_RULES, Rules
from labledger.functions.money import coalesce_to_zero, total
from labledger.functions.text import in_list
from labledger.incremental.updates import has_line_key, latest_updates
from labledger.operators.classify import first_match, is_paying_service
from labledger.operators.cohorts import (
    ORDERED,
    REGISTERED_STATUSES,
    get_cohort_statuses,
)
from labledger.operators.columns import union_by_name
from labledger.operators.dedup import select_per_distinct_row
from labledger.operators.enrich import status_clean
from labledger.operators.joins import join_lookup
from labledger.operators.ordered import SortedSlices
from labledger.plans.reconciliation import Reconciliation
from labledger.schema import ORDER_LINE_KEY, UPDATE_SORT_COLUMNS


def summarize_deduction_outcomes(run: Reconciliation, updates: DataFrame) -> DataFrame:
    """Aggregate open rows by deduction ``reason`` and the ``outcome`` of their latest update."""
    status = status_clean()
    outcome_rules = [
        (status.isin(*REGISTERED_STATUSES), "realised"),
        (status.isin(get_cohort_statuses(ORDERED)), "open"),
    ]
    latest = latest_updates(
        updates.select(*ORDER_LINE_KEY, *UPDATE_SORT_COLUMNS, "accession_status")
    )
    latest = latest.select(
        *ORDER_LINE_KEY, first_match(outcome_rules, default="other").alias("outcome")
    )
    reason_window = Window.partitionBy("reason")
    return (
        join_lookup(
            doubted_rows(run.audited, run.cancellations), latest, ORDER_LINE_KEY
        )
        .groupBy("reason", coalesce("outcome", lit("no_update")).alias("outcome"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            total(col("amount") * col("n_rows")).alias("amount_total"),
        )
        .withColumn("row_share", col("n_rows") / F.sum("n_rows").over(reason_window))
    )


def compute_rollforward(
    dump: DataFrame, updates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the opening balance, four movements and closing balance of open lines per change date.

    A line's ``value`` is null while it is not open. Its rows in the dump are treated as an initial
    event with a null date, which provides the first day's opening balance.
    """
    open_rows = dump.filter(has_line_key() & _is_open(rules))
    initial_by_line = select_per_distinct_row(
        open_rows, *ORDER_LINE_KEY, "amount"
    ).groupBy(*ORDER_LINE_KEY)
    changes = updates.filter(has_line_key()).select(
        *ORDER_LINE_KEY,
        *UPDATE_SORT_COLUMNS,
        when(_is_open(rules), coalesce_to_zero(col("amount"))).alias("value"),
        in_list(status_clean(), REGISTERED_STATUSES).alias("is_realised"),
    )
    events = union_by_name(
        [changes.distinct(), initial_by_line.agg(total().alias("value"))]
    )
    events = (
        SortedSlices.of(events, ORDER_LINE_KEY, UPDATE_SORT_COLUMNS)
        .with_previous("before", ["value"])
        .rows
    )

    new_value = col("value")
    old_value = col("before.value")
    is_realised = col("is_realised")
    movements = {
        "entered_total": total(new_value, where=old_value.isNull()),
        "repriced_total": total(new_value - old_value),
        "realised_total": total(old_value, where=new_value.isNull() & is_realised),
        "withdrawn_total": total(old_value, where=new_value.isNull() & ~is_realised),
    }
    daily_movements = events.groupBy(
        col("changed_at").cast("date").alias("movement_date")
    ).agg(
        total(coalesce_to_zero(new_value) - coalesce_to_zero(old_value)).alias(
            "change"
        ),
        *(amount.alias(name) for name, amount in movements.items()),
    )
    # An unpartitioned window is safe here because there is at most one row per day.
    closing_balance = F.sum("change").over(Window.orderBy("movement_date"))
    return daily_movements.select(
        "movement_date",
        coalesce_to_zero(closing_balance - col("change")).alias("opening_total"),
        *movements,
        coalesce_to_zero(closing_balance).alias("closing_total"),
    ).dropna(subset="movement_date")


def _is_open(rules: Rules) -> Column:
    return in_list(status_clean(), get_cohort_statuses(ORDERED)) & is_paying_service(
        rules
    )
