"""Checks for exports whose orders are dropped because of missing or unparseable order dates."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    struct,
    translate,
    when,
    zeroifnull,
)

from labledger.config import DEFAULT_RULES, Rules
from labledger.functions.money import total
from labledger.operators.classify import first_match, is_paying_service
from labledger.operators.enrich import parse_order_time
from labledger.sources.dump import IngestResult

ORDER_DATE_CHECKS = "unreadable_order_dates"
UNDATED = "undated"

_COUNT_COLUMNS = ("n_rows", "n_missing", "n_unreadable")


def unreadable_order_dates(
    ingested: IngestResult, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the count and billable amount of rows without an order time, per accepted file.

    ``top_layout`` is the most common pattern among the unparseable values, such as
    ``99-AAA-9999``. It indicates which format to add to ``extra_date_formats``.
    """
    raw_date = col("order_created_raw")
    is_undated = col("is_undated")
    layout = col("layout")
    pattern = translate(
        raw_date, string.digits + string.ascii_letters, "9" * 10 + "A" * 52
    )
    layout_stats = (
        ingested.rows.withColumn("is_undated", parse_order_time(rules).isNull())
        .groupBy("file_id", when(is_undated, pattern).alias("layout"))
        .agg(
            count("*").alias("n_rows"),
            count_if(raw_date.isNull()).alias("n_missing"),
            count_if(is_undated & raw_date.isNotNull()).alias("n_unreadable"),
            total(where=is_undated & is_paying_service(rules)).alias("amount"),
        )
    )
    sort_key = when(layout.isNotNull(), struct(-col("n_unreadable"), layout))
    files = ingested.accepted.unionByName(
        layout_stats, allowMissingColumns=True
    ).groupBy("file_id")
    files = files.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
        total().alias("undated_total"),
        min_by(layout, sort_key).alias("top_layout"),
    )
    n_rows = col("n_rows")
    n_undated = col("n_missing") + col("n_unreadable")
    verdicts = [
        (n_rows == 0, "no_rows"),
        (n_undated == n_rows, UNDATED),
        (n_undated > 0, "partly_dated"),
    ]
    return files.withColumn("verdict", first_match(verdicts, default="dated"))


def print_date_findings(checks: DataFrame) -> int:
    """Say how many rows have no readable order date, and return the number of undated files."""
    n_undated = zeroifnull(F.sum(col("n_missing") + col("n_unreadable")))
    n_rows, n_files = checks.agg(n_undated, count_if(col("verdict") == UNDATED)).first()
    print(f"{n_rows:,} rows have no readable order date and cannot be billed")
    if n_files:
        print(
            f"WARNING: {n_files:,} files have no readable order date; see {ORDER_DATE_CHECKS}"
        )
    return n_files
