"""Order updates: full-row change records that may arrive late, duplicated or out of order.

An order line's current state is its latest update, ordered by change time and then update ID.
Export time only records when an update arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, percentile_approx, struct

from labledger.functions.dates import timestamp_literal
from labledger.operators.columns import union_by_name
from labledger.operators.dedup import last_row_per_key
from labledger.operators.joins import semi_join, join_lookup
from labledger.schema import (
    ORDER_LINE_KEY,
    UPDATE_SORT_COLUMNS,
    UPDATE_SCHEMA,
    validate_dump_schema,
)
from labledger.storage.scratch import materialize
from labledger.storage.store import Store

ORDERS_TABLE = "orders"
UNASSIGNED_UPDATES_TABLE = "unassigned_updates"


def has_line_key() -> Column:
    """Check whether both columns of the order line key are non-null."""
    return isnotnull("order_number") & isnotnull("test_ordered")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order line. On a stream this is a stateful aggregation."""
    keyed_updates = updates.filter(has_line_key()).drop("exported_at")
    return last_row_per_key(keyed_updates, ORDER_LINE_KEY, *UPDATE_SORT_COLUMNS)


def apply_updates(dump: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert into the dump, replacing all rows of each updated line with its latest update."""
    latest = latest_updates(updates).drop(*UPDATE_SORT_COLUMNS)
    unchanged = join_lookup(
        dump, latest.select(*ORDER_LINE_KEY), ORDER_LINE_KEY, "left_anti"
    )
    return union_by_name([unchanged, latest])


def split_by_export_time(updates: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the updates into batches of roughly equal size covering consecutive export time ranges."""
    exported_at = col("exported_at")
    quantiles = [(i + 1) / n_batches for i in range(n_batches)]
    upper_bounds = (
        updates.agg(percentile_approx(exported_at, quantiles, 10 * n_batches)).first()[
            0
        ]
        or []
    )
    batches, remaining = [], updates
    for upper_bound in sorted(set(upper_bounds))[:-1]:
        batches.append(remaining.filter(exported_at <= timestamp_literal(upper_bound)))
        remaining = updates.filter(exported_at > timestamp_literal(upper_bound))
    return [*batches, remaining]


def initialize_orders_table(dump: DataFrame, store: Store) -> None:
    """Create the orders table from the dump if it does not already exist."""
    if ORDERS_TABLE in store:
        return
    validate_dump_schema(dump)
    null_version_columns = {
        name: lit(None).cast(UPDATE_SCHEMA[name].dataType)
        for name in UPDATE_SORT_COLUMNS
    }
    with store.draft() as draft:
        draft.upsert(
            ORDERS_TABLE, dump.withColumns(null_version_columns), ORDER_LINE_KEY
        )


def merge_updates(updates: DataFrame, store: Store) -> None:
    """Upsert a batch into the orders table, writing only lines that are new or have a newer version.

    Each stored row carries its update's version, so stale and duplicate updates are ignored.
    Updates without a complete line key are deduplicated and stored in a separate table.
    """
    orders = store.read(ORDERS_TABLE)
    version = struct(*UPDATE_SORT_COLUMNS)
    latest = materialize(latest_updates(updates), "latest-updates")
    stored_versions = orders.filter(isnotnull("update_id")).select(
        *ORDER_LINE_KEY, version.alias("stored")
    )
    newer_updates = (
        latest.join(
            semi_join(stored_versions, latest, ORDER_LINE_KEY),
            list(ORDER_LINE_KEY),
            "left",
        )
        .filter(isnull("stored") | (version > col("stored")))
        .drop("stored")
    )
    with store.draft() as draft:
        draft.upsert(
            ORDERS_TABLE,
            union_by_name([orders.limit(0), newer_updates]),
            ORDER_LINE_KEY,
        )
        draft.upsert(
            UNASSIGNED_UPDATES_TABLE,
            updates.filter(~has_line_key()).distinct(),
            ["update_id"],
        )
