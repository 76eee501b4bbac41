"""Helpers for adding, renaming and aligning DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from labledger.functions.dates import format_date
from labledger.functions.text import TRIM_CHARS


def column(name: str) -> Column:
    """Reference a column by its literal name, quoted so that names like ``Ref. No`` resolve."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown for downstream filters on them.

    With ``withColumns``, Spark would push the filter down and re-evaluate a column for each
    reference to it. The filter cannot be pushed past the single-row generator used here.
    """
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline(array(struct_col)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every column name."""
    return df.toDF(*(name.strip(TRIM_CHARS) for name in df.columns))


def rename_columns(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename columns to their canonical names, ignoring aliases not present in ``df``.

    Unlike ``withColumnsRenamed``, matching is case-sensitive.
    """
    return df.toDF(*(aliases.get(name, name) for name in df.columns))


def ensure_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add any of ``names`` missing from ``df`` as null string columns."""
    existing = {name.lower() for name in df.columns}
    missing = {
        name: lit(None).cast("string") for name in names if name.lower() not in existing
    }
    return df.withColumns(missing) if missing else df


def format_dates(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Format the given timestamp columns like ``09-Dec-2025``, skipping any not in ``df``."""
    return df.withColumns(
        {name: format_date(column(name)) for name in names if name in df.columns}
    )
