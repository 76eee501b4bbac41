"""Parsing, aggregation and formatting of decimal amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_number,
    lit,
    when,
    zeroifnull,
)

from labledger.schema import AMOUNT_TYPE, TOTAL_TYPE

_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_amount(text: Column) -> Column:
    """Parse a numeric string to two decimal places.

    Returns null for thousands separators (``'1,200'``), non-numeric text and overflow. The
    magnitude is checked as a double first, because a decimal cast would expand an extreme
    exponent digit by digit before rounding to zero or overflowing.
    """
    magnitude = when(text.rlike(_NUMBER_PATTERN), F.abs(text.try_cast("double")))
    return (
        when(magnitude < 1e-3, "0").when(magnitude < 1e17, text).try_cast(AMOUNT_TYPE)
    )


def coalesce_to_zero(amount: Column) -> Column:
    """Replace a null amount with 0 and cast to ``TOTAL_TYPE``."""
    return zeroifnull(amount).cast(TOTAL_TYPE)


def total(amount: Column | str = "amount", where: Column | None = None) -> Column:
    """Sum the amounts, optionally filtered by ``where``. Returns 0 if there are none."""
    if isinstance(amount, str):
        amount = col(amount)
    return coalesce_to_zero(F.sum(amount if where is None else when(where, amount)))


def count_and_total_aggs() -> tuple[Column, Column]:
    """Return the ``n_rows`` and ``amount_total`` aggregates used by most summaries."""
    return count("*").alias("n_rows"), total().alias("amount_total")


def format_currency(amount: Column, symbol: str = "₹") -> Column:
    """Write an amount like ``₹1,234,567.50`` or ``₹-990.00``."""
    return concat(lit(symbol), format_number(amount, 2))
