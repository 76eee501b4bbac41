"""Assign each order a sales territory: its area sales manager (``asm``) and ``region``.

The account that created the order takes precedence, with the physician as the fallback. Joins
use exact, null-safe key equality.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from labledger.operators.classify import first_match
from labledger.operators.columns import ensure_columns
from labledger.operators.dedup import (
    first_row_per_key,
    compress_duplicates,
    expand_duplicates,
)
from labledger.operators.joins import join_lookup
from labledger.schema import CREATOR_COLUMNS, TERRITORY_COLUMNS

# Join key of each lookup table.
LOOKUP_KEYS = {"creator": "created_by", "physician": "physician_name"}

_FALLBACK_COLUMNS = {name: f"{name}_fallback" for name in TERRITORY_COLUMNS}
_MISSING_FLAG_COLUMNS = {name: f"_lacks_{name}" for name in TERRITORY_COLUMNS}


def creator_territories(creators: DataFrame) -> DataFrame:
    """Deduplicate the creator lookup, keeping each account's first row even if it has nulls."""
    deduplicated = first_row_per_key(
        creators.select(*CREATOR_COLUMNS), ["created_by"], "source_row"
    )
    return deduplicated.drop("source_row")


def select_physician_territories(physicians: DataFrame) -> DataFrame:
    """Select all physician lookup rows, adding the ``asm`` and ``region`` columns if absent."""
    return ensure_columns(physicians, TERRITORY_COLUMNS).select(
        "physician_name", *TERRITORY_COLUMNS
    )


def join_creator_territory(
    orders: DataFrame, creators: DataFrame, key_sample: DataFrame | None = None
) -> DataFrame:
    """Left join the creator's ``asm`` and ``region``, preserving the row count."""
    return join_lookup(
        orders, creator_territories(creators), ["created_by"], "left", key_sample
    )


def join_physician_territory(
    orders: DataFrame, physicians: DataFrame, key_sample: DataFrame | None = None
) -> DataFrame:
    """Add ``asm_fallback`` and ``region_fallback``, with one row per matching physician lookup row.

    Duplicate lookup rows are collapsed for the join and expanded afterwards, in case the lookup
    is also skewed on physician name.
    """
    fallback = compress_duplicates(
        select_physician_territories(physicians).withColumnsRenamed(_FALLBACK_COLUMNS)
    )
    return expand_duplicates(
        join_lookup(orders, fallback, ["physician_name"], "left", key_sample)
    )


def resolve_territory(joined: DataFrame) -> DataFrame:
    """Coalesce ``asm`` and ``region`` independently with their fallback columns."""
    coalesced_cols = {
        name: coalesce(name, fallback) for name, fallback in _FALLBACK_COLUMNS.items()
    }
    return joined.withColumns(coalesced_cols).drop(*_FALLBACK_COLUMNS.values())


def assign_territory(
    orders: DataFrame,
    creators: DataFrame,
    physicians: DataFrame,
    with_sources: bool = False,
) -> DataFrame:
    """Add ``asm`` and ``region``, repeating each order once per matching physician lookup row.

    ``with_sources`` also adds ``asm_source`` and ``region_source``, naming each value's lookup.
    """
    joined = join_creator_territory(orders, creators)
    joined = join_physician_territory(
        joined, physicians, orders.select("physician_name")
    )
    if with_sources:
        joined = joined.withColumns(
            {f"{name}_source": _territory_source(name) for name in TERRITORY_COLUMNS}
        )
    return resolve_territory(joined)


def assign_distinct_territories(
    orders: DataFrame,
    creators: DataFrame,
    physicians: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``asm`` and ``region``, returning one row per order and distinct territory.

    For distinct orders this is equivalent to ``assign_territory(...).distinct()``, but it
    deduplicates the lookup rather than the much larger result. ``like`` is used to sample join
    keys: it should be cheaper to scan than ``orders`` and have a similar distribution of
    creators and physicians.
    """
    like = orders if like is None else like
    with_creator = join_creator_territory(orders, creators, like.select("created_by"))
    with_creator = with_creator.withColumns(
        {flag: col(name).isNull() for name, flag in _MISSING_FLAG_COLUMNS.items()}
    )
    joined = join_lookup(
        with_creator,
        _fallbacks_by_null_pattern(physicians),
        ["physician_name", *_MISSING_FLAG_COLUMNS.values()],
        key_sample=like.select("physician_name"),
    )
    return resolve_territory(joined).drop(*_MISSING_FLAG_COLUMNS.values())


def _fallbacks_by_null_pattern(physicians: DataFrame) -> DataFrame:
    """Return the distinct fallback values per physician and combination of null territory columns."""
    null_patterns = [
        struct(
            *(
                lit(is_null).alias(flag)
                for flag, is_null in zip(_MISSING_FLAG_COLUMNS.values(), pattern)
            )
        )
        for pattern in product([True, False], repeat=len(TERRITORY_COLUMNS))
        if any(pattern)
    ]
    fallback_cols = {
        _FALLBACK_COLUMNS[name]: when(col(_MISSING_FLAG_COLUMNS[name]), col(name))
        for name in TERRITORY_COLUMNS
    }
    candidates = select_physician_territories(physicians).select(
        "*", inline(array(*null_patterns))
    )
    return candidates.withColumns(fallback_cols).drop(*TERRITORY_COLUMNS).distinct()


def _territory_source(name: str) -> Column:
    return first_match(
        [
            (col(name).isNotNull(), "creator"),
            (col(_FALLBACK_COLUMNS[name]).isNotNull(), "physician"),
        ]
    )
