"""Territory lookup checks: conflicting entries, unmapped keys and their revenue impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    min_by,
    struct,
)

from labledger.functions.money import count_and_total_aggs, total
from labledger.functions.text import loose_form
from labledger.operators.columns import union_by_name
from labledger.operators.dedup import first_row_per_key, select_per_distinct_row
from labledger.operators.joins import join_lookup, join_null_safe
from labledger.operators.territory import LOOKUP_KEYS, assign_distinct_territories
from labledger.schema import TERRITORY_COLUMNS

_LOOKUP_ENTRY_KEY = ("lookup_name", "lookup_key")


def first_lookup_rows(creators: DataFrame, physicians: DataFrame) -> DataFrame:
    """Return the first row, row count and distinct territory count for each lookup and key."""
    first_row = min_by(struct("source_row", *TERRITORY_COLUMNS), "source_row")
    return (
        _union_lookups(creators, physicians)
        .groupBy(*_LOOKUP_ENTRY_KEY, *TERRITORY_COLUMNS)
        .agg(F.min("source_row").alias("source_row"), count("*").alias("n_rows"))
        .groupBy(*_LOOKUP_ENTRY_KEY)
        .agg(
            first_row.alias("first"),
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_territories"),
        )
        .select(*_LOOKUP_ENTRY_KEY, "first.*", "n_rows", "n_territories")
    )


def fanout_overcount(
    billed: DataFrame, creators: DataFrame, physicians: DataFrame
) -> DataFrame:
    """Return the revenue overcounted per physician by join fan-out on conflicting territories.

    ``billed`` holds dump rows. A row's fan-out depends only on its creator and physician, so
    rows are pre-aggregated by those keys before the lookup joins.
    """
    key_totals = _aggregate_by_lookup_keys(billed)
    with_territories = assign_distinct_territories(
        key_totals, creators, physicians, like=billed
    )
    n_duplicates = col("count") - 1
    return (
        with_territories.groupBy(*key_totals.columns)
        .count()
        .filter(n_duplicates > 0)
        .groupBy("physician_name")
        .agg(
            F.sum("n_rows").alias("n_orders"),
            F.sum(col("n_rows") * n_duplicates).alias("n_extra_rows"),
            total(col("amount_total") * n_duplicates).alias("extra_amount"),
        )
    )


def unmapped_territory_keys(
    billable: DataFrame, creators: DataFrame, physicians: DataFrame
) -> DataFrame:
    """Return the creators and physicians of orders missing an ASM or region, with the cause.

    ``cause`` is ``incomplete`` if the key is in the lookup, ``spelling`` if it matches only after
    normalizing case and spacing, and ``absent`` otherwise.
    """
    keys = [col(key).alias(name) for name, key in LOOKUP_KEYS.items()]
    normalized_key = loose_form(col("lookup_key")).alias("form")
    unmapped = (
        billable.filter(isnull("asm") | isnull("region"))
        .unpivot("amount", keys, *_LOOKUP_ENTRY_KEY)
        .groupBy(*_LOOKUP_ENTRY_KEY)
        .agg(*count_and_total_aggs())
    )
    entries = _union_lookups(creators, physicians)
    exact_lookup = entries.select(
        *_LOOKUP_ENTRY_KEY, lit("incomplete").alias("exact")
    ).distinct()
    normalized_lookup = entries.select(
        "lookup_name", normalized_key, lit("spelling").alias("loose")
    ).distinct()
    cause = coalesce("exact", "loose", lit("absent")).alias("cause")
    return (
        join_null_safe(unmapped, exact_lookup, _LOOKUP_ENTRY_KEY)
        .select("*", normalized_key)
        .join(normalized_lookup, ["lookup_name", "form"], "left")
        .select(*_LOOKUP_ENTRY_KEY, cause, "n_rows", "amount_total")
    )


def territory_disagreements(
    dump: DataFrame, creators: DataFrame, physicians: DataFrame
) -> DataFrame:
    """Aggregate orders that the two lookups map to different regions, by region pair."""
    key_totals = _aggregate_by_lookup_keys(dump)
    for (name, key), lookup in zip(LOOKUP_KEYS.items(), (creators, physicians)):
        regions = lookup.select(
            "source_row", key, col("region").alias(f"{name}_region")
        )
        regions = first_row_per_key(regions, [key], "source_row").drop("source_row")
        key_totals = join_lookup(key_totals, regions, [key], "inner", dump.select(key))
    return (
        key_totals.filter(col("creator_region") != col("physician_region"))
        .groupBy("creator_region", "physician_region")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("physician_name").alias("n_physicians"),
            total("amount_total").alias("amount_total"),
        )
    )


def _aggregate_by_lookup_keys(df: DataFrame) -> DataFrame:
    """Return the count and total amount of distinct rows per creator and physician."""
    keys = LOOKUP_KEYS.values()
    return (
        select_per_distinct_row(df, *keys, "amount")
        .groupBy(*keys)
        .agg(*count_and_total_aggs())
    )


def _union_lookups(creators: DataFrame, physicians: DataFrame) -> DataFrame:
    return union_by_name(
        lookup.select(
            lit(name).alias("lookup_name"),
            col(key).alias("lookup_key"),
            "source_row",
            *TERRITORY_COLUMNS,
        )
        for (name, key), lookup in zip(LOOKUP_KEYS.items(), (creators, physicians))
    )
