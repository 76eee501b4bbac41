"""Billing checks: price outliers, duplicate billing, missed cancellations and audit sampling."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

from labledger.config import DEFAULT_RULES, Rules
from labledger.functions.dates import seconds_between
from labledger.functions.money import count_and_total_aggs
from labledger.functions.text import loose_form
from labledger.operators.audits import distinct_cancelled_names
from labledger.operators.classify import classify_payment_type
from labledger.operators.dedup import select_per_distinct_row
from labledger.operators.enrich import parse_order_time
from labledger.operators.joins import join_lookup
from labledger.operators.ordered import SortedSlices, exact_percentiles
from labledger.schema import TOTAL_TYPE
from labledger.storage.scratch import materialize


def find_price_outliers(dump: DataFrame, factor: int = 3) -> DataFrame:
    """Return rows over ``factor`` times above or below their test and payment type's median."""
    keys = ["test_ordered", "payment_type"]
    amount = col("amount")
    median = col("usual_amount")
    priced = dump.filter(col("test_ordered").isNotNull() & (amount > 0))
    priced = select_per_distinct_row(
        classify_payment_type(priced), "order_number", *keys, amount
    )
    priced = materialize(priced, "prices")
    counts = priced.groupBy(*keys, amount).count()
    medians = exact_percentiles(counts, keys, "amount", {"usual_amount": 50})
    with_median = join_lookup(
        priced, materialize(medians, "usual-prices"), keys, "inner"
    )
    return with_median.filter((amount > median * factor) | (amount * factor < median))


def repeat_test_orders(
    dump: DataFrame,
    rules: Rules = DEFAULT_RULES,
    max_gap: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return orders placed within ``max_gap`` of the patient's previous order of the same test."""
    partition_keys = ["patient_name", "test_ordered"]
    orders = (
        dump.dropna(subset=[*partition_keys, "order_number"])
        .groupBy(*partition_keys, "order_number")
        .agg(F.min(parse_order_time(rules)).alias("order_ts"))
        .dropna(subset="order_ts")
    )
    sorted_orders = SortedSlices.of(
        orders, partition_keys, ["order_ts", "order_number"]
    )
    gaps = sorted_orders.with_previous(
        "previous", ["order_ts", "order_number"]
    ).rows.select(
        *orders.columns,
        col("previous.order_number").alias("previous_order_number"),
        seconds_between(col("previous.order_ts"), col("order_ts")).alias("gap_seconds"),
    )
    return gaps.filter(col("gap_seconds") <= int(max_gap.total_seconds()))


def missed_cancellations(open_orders: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Summarize open orders whose patient name differs from a cancellation in case or spacing only."""
    cancelled_names = distinct_cancelled_names(cancellations)
    normalized_name = loose_form(col("patient_name")).alias("form")
    name_lookup = cancelled_names.groupBy(normalized_name).agg(
        F.min("patient_name").alias("listed_name")
    )
    patient_totals = open_orders.groupBy("patient_name").agg(*count_and_total_aggs())
    return (
        patient_totals.join(cancelled_names, "patient_name", "left_anti")
        .select("*", normalized_name)
        .join(name_lookup.filter(col("form") != ""), "form")
        .select("patient_name", "listed_name", "n_rows", "amount_total")
    )


def draw_audit_sample(
    billed: DataFrame, interval: Decimal = Decimal(1_000_000)
) -> DataFrame:
    """Draw a monetary-unit sample: the orders that contain every ``interval``-th billed rupee.

    Selection probability is proportional to the order amount, and the sample is deterministic.
    """
    sort_columns = ["order_ts", "order_number", "test_ordered", "amount"]
    amount = col("amount")
    running_total = col("running_total")

    def count_intervals(value: Column) -> Column:
        return call_function("div", value, lit(interval))

    population = billed.filter(amount > 0).select(*sort_columns).distinct()
    return (
        SortedSlices.of(population, [], sort_columns)
        .with_running_total("running_total", amount)
        .rows.withColumn("running_total", running_total.cast(TOTAL_TYPE))
        .withColumn(
            "n_marks",
            count_intervals(running_total) - count_intervals(running_total - amount),
        )
        .filter(col("n_marks") > 0)
    )
