"""Priority-ordered rules that classify orders by business line and payment type.

Building the expressions takes many JVM calls, so each is cached per set of rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, trim, when

from labledger.config import DEFAULT_RULES, Rules
from labledger.functions.text import contains_text, in_list


@dataclass(frozen=True)
class MatchMode:
    """String matching strategy that normalises both the column and the literals with ``fold``."""

    fold: Callable[[Column], Column]

    def one_of(self, col_name: str, values: Iterable[str]) -> Column:
        return in_list(
            self.fold(F.col(col_name)), [self.fold(lit(value)) for value in values]
        )

    def contains(
        self, col_name: str, substring: str, ignore_case: bool = False
    ) -> Column:
        return contains_text(
            self.fold(F.col(col_name)), self.fold(lit(substring)), ignore_case
        )


EXACT_MATCH = MatchMode(lambda col: col)
NORMALIZED_MATCH = MatchMode(lambda col: lower(trim(col)))


def first_match(
    rules: Sequence[tuple[Column, str | Column]], default: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first matching rule."""
    (condition, label), *remaining_rules = rules
    case_expr = when(condition, label)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


@cache
def business_line(
    rules: Rules = DEFAULT_RULES, match: MatchMode = EXACT_MATCH
) -> Column:
    """Classify as ``International``, ``Non-Service``, ``Service FOC`` (free of charge) or ``Service``.

    Any sample category containing "service" matches the service rule, even ``Non-Service``.
    """
    is_free = match.one_of("payment_status", ["FOC"])
    is_internal = (
        match.one_of("facility_name", rules.non_service_facilities)
        | match.one_of("created_by", rules.bot_accounts)
        | (is_free & match.one_of("created_by", rules.internal_foc_users))
    )
    return first_match(
        [
            (match.one_of("country", rules.international_countries), "International"),
            (is_internal, "Non-Service"),
            (is_free, "Service FOC"),
            (match.contains("sample_category", "service", ignore_case=True), "Service"),
        ],
        default="Non-Service",
    )


@cache
def payment_type(match: MatchMode = EXACT_MATCH) -> Column:
    """Classify as ``Other`` (research, even when free), ``FOC``, ``B2C``, ``B2B`` or an empty string."""
    is_free = match.one_of("payment_status", ["FOC"]) | match.one_of(
        "order_type", ["FOC"]
    )
    return first_match(
        [
            (match.contains("order_type", "Research"), "Other"),
            (is_free, "FOC"),
            (match.one_of("order_type", ["Retail"]), "B2C"),
            (match.one_of("order_type", ["MOU"]), "B2B"),
        ],
        default="",
    )


@cache
def is_paying_service(rules: Rules = DEFAULT_RULES) -> Column:
    """Whether a dump row is a ``Service`` order with a billable payment type."""
    is_billable = in_list(payment_type(), rules.billable_payment_types)
    return is_billable & (business_line(rules) == "Service")


def classify_business(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the ``business`` column."""
    return orders.withColumn("business", business_line(rules))


def classify_payment_type(orders: DataFrame) -> DataFrame:
    """Add the ``payment_type`` column."""
    return orders.withColumn("payment_type", payment_type())
