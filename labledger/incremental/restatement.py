"""Restatement of a previously reported month after later updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from labledger.functions.money import coalesce_to_zero, total
from labledger.incremental.updates import apply_updates
from labledger.operators import enrich
from labledger.operators.classify import first_match
from labledger.operators.columns import union_by_name
from labledger.operators.revenue import MEASURES
from labledger.plans.reconciliation import Reconciliation
from labledger.schema import ORDER_LINE_KEY


def restate(run: Reconciliation, updates: DataFrame) -> Reconciliation:
    """Reconcile the run's month with ``updates`` applied. Earlier months are excluded from the merge."""
    month_rows = enrich.filter_by_order_time(
        run.dump, run.period.month_to_cutoff, run.rules
    )
    return run.on(apply_updates(month_rows.drop("order_ts"), updates))


def compare_summaries(original: DataFrame, restated: DataFrame) -> DataFrame:
    """Return one row per revenue measure with its original total, restated total and difference."""
    is_later = col("is_later")
    return (
        _union_versions(original, restated)
        .unpivot("is_later", list(MEASURES), "measure", "amount")
        .groupBy("measure")
        .agg(
            total(where=~is_later).alias("original_total"),
            total(where=is_later).alias("restated_total"),
        )
        .withColumn(
            "difference",
            coalesce_to_zero(col("restated_total") - col("original_total")),
        )
    )


def diff_cohorts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the order lines added, removed or changed in each cohort between two runs."""
    group_keys = ["cohort", *ORDER_LINE_KEY]
    is_later = col("is_later")
    aggregates = {
        "rows_before": count_if(~is_later),
        "rows_after": count_if(is_later),
        "amount_before": total(where=~is_later),
        "amount_after": total(where=is_later),
    }
    rows_before, rows_after, amount_before, amount_after = map(col, aggregates)
    change_kind = first_match(
        [(rows_before == 0, "added"), (rows_after == 0, "removed")], "changed"
    )
    return (
        _union_versions(before, after)
        .groupBy(*group_keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .filter((rows_before != rows_after) | (amount_before != amount_after))
        .select(*group_keys, change_kind.alias("change_kind"), *aggregates)
    )


def _union_versions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    versions = [(earlier, False), (later, True)]
    return union_by_name(
        df.withColumn("is_later", lit(is_later)) for df, is_later in versions
    )
