"""Revenue by territory and physician, and aging of unfinished orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    date_diff,
    desc,
    grouping_id,
    lit,
    row_number,
)

from labledger.config import TimeRange
from labledger.functions.money import count_and_total_aggs, total
from labledger.operators.classify import first_match
from labledger.operators.cohorts import (
    ACCESSIONED,
    COHORTS,
    in_cohort,
    get_cohort_statuses,
)
from labledger.operators.columns import union_by_name
from labledger.plans.reconciliation import Reconciliation

# Inclusive upper bound of each age bucket in days; older orders fall into an open-ended bucket.
AGE_BUCKET_UPPER_BOUNDS = (7, 30, 90)

UNFINISHED_STATUSES = get_cohort_statuses(
    *(cohort for cohort in COHORTS if cohort != ACCESSIONED)
)


def territory_revenue_rollup(cohorts: DataFrame) -> DataFrame:
    """Roll up cohort totals by region, manager and payment type, with subtotals and a grand total.

    ``depth`` is the number of grouping columns, which distinguishes subtotals from null values.
    """
    dimensions = ["region", "asm", "payment_type"]
    # A dummy row with a null cohort affects no totals but ensures a grand total for empty input.
    dummy_row = cohorts.sparkSession.range(1).select(
        lit(None).cast("string").alias("cohort")
    )
    totals = [total(where=in_cohort(name)).alias(f"{name}_total") for name in COHORTS]
    depth = (len(dimensions) - bit_count(grouping_id())).alias("depth")
    rollup = union_by_name([cohorts, dummy_row]).rollup(*dimensions)
    rollup = rollup.agg(depth, count("cohort").alias("n_rows"), *totals)
    result = rollup.filter((col("n_rows") > 0) | (col("depth") == 0))
    return result.select("depth", *(name for name in result.columns if name != "depth"))


def leading_physicians_by_region(accessioned: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` physicians by revenue in each region.

    Spark also applies the row-number limit before the shuffle, so a region's task receives
    at most ``top_n`` rows from each upstream task.
    """
    physician_totals = (
        accessioned.filter(col("physician_name").isNotNull())
        .groupBy("region", "physician_name")
        .agg(
            *count_and_total_aggs(), count_distinct("patient_name").alias("n_patients")
        )
    )
    rank_window = Window.partitionBy("region").orderBy(
        desc("amount_total"), "physician_name"
    )
    return (
        physician_totals.withColumn("revenue_rank", row_number().over(rank_window))
        .filter(col("revenue_rank") <= top_n)
        .select(
            "region",
            "revenue_rank",
            "physician_name",
            "n_rows",
            "n_patients",
            "amount_total",
        )
    )


def open_order_aging(run: Reconciliation) -> DataFrame:
    """Aggregate unfinished orders from all months by manager, status and age bucket in days."""
    as_of = run.period.as_of
    age_days = date_diff(lit(as_of), col("order_ts").cast("date"))
    lower_bounds = [1, *(end + 1 for end in AGE_BUCKET_UPPER_BOUNDS)]
    buckets = [
        (age_days <= end, f"{start}-{end}")
        for start, end in zip(lower_bounds, AGE_BUCKET_UPPER_BOUNDS)
    ]
    columns = ["asm", "status_clean", "order_ts", "amount"]
    return (
        run.billable_in(TimeRange.before(as_of), UNFINISHED_STATUSES, columns)
        .groupBy(
            "asm",
            "status_clean",
            first_match(buckets, f"{lower_bounds[-1]}+").alias("age_band"),
        )
        .agg(*count_and_total_aggs(), F.min("order_ts").alias("oldest_order_ts"))
    )
