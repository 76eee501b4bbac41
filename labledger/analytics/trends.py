"""Month-over-month trends in business mix and patient retention.

Window functions here run over monthly aggregates, so the number of months bounds partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, months_between, year

from labledger.config import DEFAULT_RULES, Rules
from labledger.functions.dates import truncate_to_month
from labledger.functions.money import count_and_total_aggs, total
from labledger.operators.classify import business_line, payment_type
from labledger.operators.dedup import select_per_distinct_row
from labledger.operators.enrich import filter_by_order_time


def business_mix_by_month(dump: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate orders by month, business line and payment type, with the prior month's total."""
    month = col("order_month")
    classified = select_per_distinct_row(
        filter_by_order_time(dump, rules=rules),
        truncate_to_month(col("order_ts")).alias("order_month"),
        business_line(rules).alias("business"),
        payment_type().alias("payment_type"),
        "amount",
    )
    monthly_totals = classified.groupBy(month, "business", "payment_type").agg(
        *count_and_total_aggs()
    )
    month_index = year(month) * 12 + F.month(month)
    segment_window = Window.partitionBy("business", "payment_type").orderBy(month_index)
    return monthly_totals.withColumns(
        {
            "row_share": col("n_rows")
            / F.sum("n_rows").over(Window.partitionBy(month)),
            "previous_total": F.max("amount_total").over(
                segment_window.rangeBetween(-1, -1)
            ),
        }
    )


def patient_retention(billable: DataFrame) -> DataFrame:
    """Compute patient counts, billed amounts and retention by first month and months elapsed."""
    month = truncate_to_month(col("order_ts")).alias("order_month")
    patient_months = (
        billable.filter(col("patient_name").isNotNull())
        .groupBy("patient_name", month)
        .agg(total().alias("amount"))
        .withColumn(
            "first_month", F.min("order_month").over(Window.partitionBy("patient_name"))
        )
    )
    months_later = (
        months_between("order_month", "first_month").cast("int").alias("months_later")
    )
    monthly_activity = patient_months.groupBy("first_month", months_later).agg(
        count("*").alias("n_patients"), total().alias("amount_total")
    )
    # Every patient is billed in their first month, so the maximum count is the initial count.
    n_initial_patients = F.max("n_patients").over(Window.partitionBy("first_month"))
    return monthly_activity.withColumn(
        "retention", col("n_patients") / n_initial_patients
    )
