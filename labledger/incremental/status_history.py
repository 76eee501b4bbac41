"""Status history (SCD Type 2) of order lines and the daily backlog by status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from labledger.functions.money import coalesce_to_zero, total
from labledger.incremental.updates import has_line_key
from labledger.operators.dedup import last_row_per_key
from labledger.operators.enrich import status_clean
from labledger.operators.ordered import SortedSlices
from labledger.schema import ORDER_LINE_KEY, UPDATE_SORT_COLUMNS
from labledger.storage.store import Store

STATUS_LOG_TABLE = "status_log"
STATUS_HISTORY_TABLE = "status_history"


def extract_status_events(updates: DataFrame) -> DataFrame:
    """Select the columns needed for the status history from updates with a complete line key."""
    status = status_clean().alias("status_clean")
    return updates.filter(has_line_key()).select(
        *ORDER_LINE_KEY, *UPDATE_SORT_COLUMNS, status
    )


def build_status_intervals(events: SortedSlices) -> DataFrame:
    """Collapse each line's consecutive ``events`` with the same status into one interval.

    ``events`` must be deduplicated. An event that opens an interval also closes the previous one,
    so it is exploded into a row for each.
    """
    opens_interval = col("opens")
    interval_no = col("spell_no")
    changed_at = col("changed_at")
    same_status = col("previous.status_clean").eqNullSafe(col("status_clean"))
    is_interval_start = isnull("previous") | ~same_status
    numbered_events = (
        events.with_previous("previous", ["status_clean"])
        .with_running_total("spell_no", is_interval_start.cast("int"))
        .rows.withColumn("opens", is_interval_start)
    )
    closing_flags = when(
        opens_interval & (interval_no > 1), lit([False, True])
    ).otherwise(lit([False]))
    closes_interval = col("closes")
    return (
        numbered_events.withColumn("closes", explode(closing_flags))
        .groupBy(
            *ORDER_LINE_KEY,
            (interval_no - closes_interval.cast("int")).cast("int").alias("spell_no"),
            when(closes_interval, col("previous.status_clean"))
            .otherwise(col("status_clean"))
            .alias("status_clean"),
        )
        .agg(
            F.min(changed_at).alias("valid_from"),
            F.max(when(closes_interval, changed_at)).alias("valid_to"),
            count_if(~closes_interval).alias("n_updates"),
        )
    )


def merge_into_history(updates: DataFrame, store: Store) -> None:
    """Merge a batch of updates into the stored status history.

    A late-arriving update can split or merge stored intervals, so the lines affected by the batch
    are recomputed from the event log. Other lines are not rewritten.
    """
    batch_events = extract_status_events(updates)
    logged_events = store.read_matching(STATUS_LOG_TABLE, batch_events, ORDER_LINE_KEY)
    events = SortedSlices.of(
        logged_events.unionByName(batch_events).distinct(),
        ORDER_LINE_KEY,
        UPDATE_SORT_COLUMNS,
    )
    with store.draft() as draft:
        draft.upsert(STATUS_LOG_TABLE, events.rows, ORDER_LINE_KEY)
        draft.upsert(
            STATUS_HISTORY_TABLE, build_status_intervals(events), ORDER_LINE_KEY
        )


def daily_status_backlog(updates: DataFrame) -> DataFrame:
    """Compute the end-of-day line count and total amount for each status.

    To avoid exploding lines into one row per day, each change emits a negative delta for the old
    state and a positive delta for the new one. The backlog is the running total of these deltas.
    Every window partition holds at most one row per day.
    """
    backlog_date = col("backlog_date")
    dated_updates = updates.withColumn("backlog_date", col("changed_at").cast("date"))
    states = dated_updates.filter(has_line_key()).select(
        *ORDER_LINE_KEY,
        backlog_date,
        *UPDATE_SORT_COLUMNS,
        status_clean().alias("status_clean"),
        "amount",
    )
    states = last_row_per_key(
        states, [*ORDER_LINE_KEY, "backlog_date"], *UPDATE_SORT_COLUMNS
    )

    state = struct("status_clean", "amount")
    line_window = Window.partitionBy(*ORDER_LINE_KEY).orderBy(backlog_date)
    states = states.withColumn("old", lag(state).over(line_window))
    deltas = array(
        _backlog_delta(state, 1), when(isnotnull("old"), _backlog_delta(col("old"), -1))
    )
    daily_deltas = (
        states.select(backlog_date, inline(array_compact(deltas)))
        .groupBy(backlog_date, "status_clean")
        .agg(F.sum("n_lines").alias("n_lines"), total().alias("amount"))
    )
    return _compute_daily_balances(
        daily_deltas, dated_updates.select(backlog_date).distinct()
    )


def _compute_daily_balances(daily_deltas: DataFrame, days: DataFrame) -> DataFrame:
    """Compute running totals per status and forward-fill them over ``days`` that have no delta."""
    date_window = Window.orderBy("backlog_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days = days.withColumn("day_no", row_number().over(date_window))
    days = days.withColumn("n_days", F.max("day_no").over(unbounded_window))

    status_window = Window.partitionBy("status_clean").orderBy("day_no")
    balances = daily_deltas.join(days, "backlog_date").select(
        "status_clean",
        F.sum("n_lines").over(status_window).alias("n_lines"),
        coalesce_to_zero(F.sum("amount").over(status_window)).alias("amount_total"),
        col("day_no").alias("since"),
        coalesce(lead("day_no").over(status_window) - 1, "n_days").alias("until"),
    )
    return (
        balances.filter(col("n_lines") > 0)
        .withColumn("day_no", explode(sequence("since", "until")))
        .join(days, "day_no")
        .select("backlog_date", "status_clean", "n_lines", "amount_total")
    )


def _backlog_delta(state: Column, sign: int) -> Column:
    return struct(
        state["status_clean"].alias("status_clean"),
        lit(sign).alias("n_lines"),
        (state["amount"] * sign).alias("amount"),
    )
