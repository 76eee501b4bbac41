"""Updates to the creator lookup from new territory sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from labledger.functions.money import count_and_total_aggs, total
from labledger.operators.dedup import last_row_per_key, select_per_distinct_row
from labledger.operators.joins import join_null_safe
from labledger.schema import TERRITORY_COLUMNS

_ACCOUNT_KEY = ["created_by"]


def upsert_territories(territories: DataFrame, sheet_records: DataFrame) -> DataFrame:
    """Upsert creator sheet records into a territory lookup with one row per account.

    An account's first record in the latest sheet that lists it replaces its entire existing row.
    """
    creator_records = sheet_records.filter(col("kind") == "creator")
    revised = last_row_per_key(
        creator_records, ["lookup_key"], "file_id", -col("record_no")
    )
    revised = revised.select(col("lookup_key").alias("created_by"), *TERRITORY_COLUMNS)
    return join_null_safe(territories, revised, _ACCOUNT_KEY, "left_anti").unionByName(
        revised
    )


def summarize_reassigned_business(
    dump: DataFrame, old_territories: DataFrame, new_territories: DataFrame
) -> DataFrame:
    """Aggregate the rows and amounts whose sales manager differs between two territory lookups."""
    deduplicated = select_per_distinct_row(dump, *_ACCOUNT_KEY, "amount")
    account_totals = deduplicated.groupBy(*_ACCOUNT_KEY).agg(*count_and_total_aggs())
    for column_name, territories in {
        "old_asm": old_territories,
        "new_asm": new_territories,
    }.items():
        managers = territories.select(*_ACCOUNT_KEY, col("asm").alias(column_name))
        account_totals = join_null_safe(account_totals, managers, _ACCOUNT_KEY)
    return (
        account_totals.filter(~col("old_asm").eqNullSafe(col("new_asm")))
        .groupBy("old_asm", "new_asm")
        .agg(
            F.sum("n_rows").alias("n_rows"), total("amount_total").alias("amount_total")
        )
    )
