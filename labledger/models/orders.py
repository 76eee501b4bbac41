"""Order-level predictions from features available at order time.

Each job trains on orders before a cutoff date, saves its model, and scores later orders with
the saved model. The actual value is returned alongside the prediction so that the model can be
evaluated on held-out orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exp,
    expm1,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    weekday,
    when,
)

from labledger.config import DEFAULT_RULES, Rules
from labledger.functions.dates import timestamp_literal, seconds_between
from labledger.functions.text import in_list, loose_form
from labledger.models.effects import EffectsModel
from labledger.operators.cohorts import PROBLEM_CASE, get_cohort_statuses
from labledger.operators.dedup import select_per_distinct_row
from labledger.operators.enrich import status_clean, with_timestamps
from labledger.storage.scratch import materialize
from labledger.storage.store import Store

# Delays longer than 90 days are treated as date entry errors.
MAX_DELAY_HOURS = 2160


def problem_case_risk(
    dump: DataFrame, store: Store, learn_before: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the problem case probability for each order placed on or after ``learn_before``."""
    is_problem = in_list(status_clean(), get_cohort_statuses(PROBLEM_CASE)).alias(
        "is_problem"
    )
    is_before_cutoff = col("order_ts") < timestamp_literal(learn_before)
    orders = _deduplicate_orders(dump, rules, is_problem)

    model = EffectsModel(
        "problem_case_model",
        _sample_handling_features(),
        shrinkage=3.0,
        predicts_chance=True,
    )
    model.train(orders.filter(is_before_cutoff), col("is_problem"), store)
    return model.score(orders.filter(~is_before_cutoff), store).select(
        "order_number",
        "test_ordered",
        "order_ts",
        "is_problem",
        col("score").alias("risk"),
    )


def estimate_missing_amounts(
    dump: DataFrame, store: Store, learn_before: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate amounts for rows with a null amount and priced rows on or after ``learn_before``.

    Discounts multiply a test's list price, so the model is fitted on log amounts. Facilities
    negotiate their own terms per order type.
    """
    amount = col("amount")
    order_type = loose_form(col("order_type"))
    features = {
        "test": col("test_ordered"),
        "terms": order_type,
        "facility": col("facility_name"),
        "facility_terms": concat("facility_name", lit("|"), order_type),
    }
    is_before_cutoff = col("order_ts") < timestamp_literal(learn_before)
    orders = _deduplicate_orders(dump, rules, "order_type", "amount")

    model = EffectsModel("price_model", features, shrinkage=0.5)
    model.train(orders.filter((amount > 0) & is_before_cutoff), log(amount), store)
    scored = model.score(
        orders.filter(amount.isNull() | ((amount > 0) & ~is_before_cutoff)), store
    )
    return scored.select(
        "order_number", "test_ordered", amount, exp("score").alias("estimated_amount")
    )


def predict_accession_delay(
    dump: DataFrame, store: Store, learn_before: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the hours until accession for each order placed on or after ``learn_before``.

    Only samples accessioned before that date are used for training. The label is log-transformed
    so that predictions reflect the typical delay rather than a mean inflated by outliers.
    """
    delay_hours = seconds_between(col("order_ts"), col("accession_ts")) / 3600
    actual_hours = when(delay_hours.between(0, MAX_DELAY_HOURS), delay_hours)
    cutoff = timestamp_literal(learn_before)
    orders = _deduplicate_orders(
        dump, rules, "accession_ts", actual_hours.alias("actual_hours")
    )
    training_orders = orders.filter(
        isnotnull("actual_hours") & (col("accession_ts") < cutoff)
    )

    model = EffectsModel("delay_model", _sample_handling_features(), shrinkage=2.0)
    model.train(training_orders, log1p("actual_hours"), store)
    predicted_hours = greatest(expm1("score"), lit(0.0)).alias("predicted_hours")
    return model.score(orders.filter(col("order_ts") >= cutoff), store).select(
        "order_number", "test_ordered", "order_ts", "actual_hours", predicted_hours
    )


def _deduplicate_orders(
    dump: DataFrame, rules: Rules, *extra_cols: str | Column
) -> DataFrame:
    """Deduplicate full rows and materialize the columns shared by training and scoring."""
    base_cols = ["order_number", "test_ordered", "facility_name", "order_ts"]
    orders = select_per_distinct_row(
        with_timestamps(dump, rules), *base_cols, *extra_cols, identity=dump.columns
    )
    return materialize(orders, "distinct-orders")


def _sample_handling_features() -> dict[str, Column]:
    """Return the features that affect sample handling: test, facility and order weekday."""
    return {
        "test": col("test_ordered"),
        "facility": col("facility_name"),
        "weekday": weekday(col("order_ts").cast("date")),
    }
