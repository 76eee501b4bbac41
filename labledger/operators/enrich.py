"""Transformations from raw dump rows to enriched and billable orders."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from labledger.config import ALL_TIME, DEFAULT_RULES, Rules, TimeRange
from labledger.functions.dates import may_be_in_range, parse_day_first, within_bounds
from labledger.functions.text import clean_label
from labledger.operators.classify import business_line, is_paying_service, payment_type
from labledger.operators.columns import column, with_columns_no_pushdown
from labledger.operators.dedup import select_per_distinct_row
from labledger.operators.sizing import repartition_if_needed
from labledger.operators.territory import (
    LOOKUP_KEYS,
    assign_distinct_territories,
    assign_territory,
)
from labledger.schema import (
    DERIVED_COLUMNS,
    TERRITORY_COLUMNS,
    TIMESTAMP_SOURCE_COLUMNS,
    validate_dump_schema,
)


def parse_order_time(rules: Rules = DEFAULT_RULES) -> Column:
    """Parse a dump row's order timestamp, returning null if it is unparseable."""
    return parse_day_first(col("order_created_raw"), rules.extra_date_formats)


def status_clean() -> Column:
    """Return a dump row's status, trimmed and in title case."""
    return clean_label(col("accession_status"))


def with_timestamps(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``order_ts``, ``accession_ts`` and ``collection_ts``, skipping any that already exist."""
    existing_columns = orders.columns
    return orders.withColumns(
        {
            name: parse_day_first(col(raw_name), rules.extra_date_formats)
            for name, raw_name in TIMESTAMP_SOURCE_COLUMNS.items()
            if name not in existing_columns
        }
    )


def filter_by_order_time(
    dump: DataFrame, time_range: TimeRange = ALL_TIME, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep rows with a parseable order time in ``time_range``, adding it as ``order_ts``."""
    if not rules.extra_date_formats:
        dump = dump.filter(may_be_in_range(col("order_created_raw"), time_range))
    parsed = with_columns_no_pushdown(dump, order_ts=parse_order_time(rules))
    return parsed.filter(within_bounds(col("order_ts"), *time_range))


def enrich_orders(
    dump: DataFrame,
    creators: DataFrame,
    physicians: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add labels, territory and timestamps to every dump row. Extra columns are passed through.

    No rows are filtered out, and each row fans out to one per matching physician lookup row.
    """
    validate_dump_schema(dump)
    return _with_derived_columns(
        assign_territory(repartition_if_needed(dump), creators, physicians), rules
    )


def filter_billable_rows(
    dump: DataFrame,
    time_range: TimeRange = ALL_TIME,
    rules: Rules = DEFAULT_RULES,
    statuses: Iterable[str] | None = None,
) -> DataFrame:
    """Return the billable service rows in ``time_range`` with ``order_ts``, keeping duplicates.

    ``statuses`` optionally filters by cleaned status. Queries with set semantics need only
    these rows, so they can skip the lookup joins and the widest shuffle.
    """
    validate_dump_schema(dump)
    billable = filter_by_order_time(dump, time_range, rules).filter(
        is_paying_service(rules)
    )
    return (
        billable
        if statuses is None
        else billable.filter(status_clean().isin(*statuses))
    )


def billable_orders(
    dump: DataFrame,
    creators: DataFrame,
    physicians: DataFrame,
    time_range: TimeRange = ALL_TIME,
    rules: Rules = DEFAULT_RULES,
    statuses: Iterable[str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate and enrich the rows from ``filter_billable_rows``.

    Rows that differ in any column, even a remark or a territory, are not duplicates. Filtering
    and deduplication run before enrichment, so the joins carry only the columns used
    downstream. Listing those in ``columns`` also prunes the others from the shuffle, which is
    worthwhile when ``time_range`` covers the full history.
    """
    billable = filter_billable_rows(dump, time_range, rules, statuses)
    if columns is None:
        return enrich_distinct(
            billable.distinct(), creators, physicians, rules, like=dump
        )
    required_columns = sorted({*columns, *LOOKUP_KEYS.values()} - {*TERRITORY_COLUMNS})
    deduplicated = select_per_distinct_row(
        _with_labels(billable, rules), *required_columns, identity=dump.columns
    )
    return assign_distinct_territories(
        deduplicated, creators, physicians, like=dump
    ).select(*columns)


def enrich_distinct(
    deduplicated: DataFrame,
    creators: DataFrame,
    physicians: DataFrame,
    rules: Rules = DEFAULT_RULES,
    like: DataFrame | None = None,
) -> DataFrame:
    """Enrich already deduplicated dump rows without introducing duplicates."""
    return _with_derived_columns(
        assign_distinct_territories(deduplicated, creators, physicians, like), rules
    )


def _with_derived_columns(orders: DataFrame, rules: Rules) -> DataFrame:
    dump_columns = [
        column(name) for name in orders.columns if name not in DERIVED_COLUMNS
    ]
    return _with_labels(orders, rules).select(*dump_columns, *DERIVED_COLUMNS)


def _with_labels(orders: DataFrame, rules: Rules) -> DataFrame:
    labels = {
        "business": business_line(rules),
        "payment_type": payment_type(),
        "status_clean": status_clean(),
    }
    labelled = with_timestamps(orders, rules).withColumns(labels)
    return labelled.withColumn("business_clean", clean_label(col("business")))
