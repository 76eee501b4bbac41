"""Deduplication helpers. They use aggregations, so duplicates are combined before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    count,
    explode,
    explode_outer,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from labledger.operators.columns import column


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct rows over all columns or the given ones. Nulls compare equal."""
    return (df if columns is None else df.select(*map(column, columns))).distinct()


def select_per_distinct_row(
    df: DataFrame, *cols: str | Column, identity: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``df.distinct().select(*cols)``, shuffling only ``cols`` rather than whole rows.

    Rows are deduplicated by a 128-bit fingerprint of their ``identity`` columns (default: all).
    Across a trillion rows, the probability of any hash collision is about 1e-15.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    identity_cols = [column(name) for name in identity or df.columns]
    hash_inputs = [expr for col in identity_cols for expr in (col.isNull(), col)]
    fingerprint = [
        xxhash64(lit(n), *hash_inputs).alias(f"_fingerprint{n}") for n in (1, 2)
    ]
    return (
        df.select(*fingerprint, *cols).distinct().drop("_fingerprint1", "_fingerprint2")
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count as ``n_copies``."""
    return df.groupBy(*map(column, df.columns)).agg(count("*").alias("n_copies"))


def compress_duplicates(df: DataFrame, at_most: int = 100_000) -> DataFrame:
    """Split ``count_duplicates`` rows into chunks of up to ``at_most`` copies, each cheap to expand."""
    remaining = explode(sequence("n_copies", lit(1), lit(-at_most)))
    chunks = count_duplicates(df).withColumn("n_copies", remaining)
    return chunks.withColumn("n_copies", least("n_copies", lit(at_most)).cast("int"))


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times, or once if ``n_copies`` is null."""
    copies = explode_outer(array_repeat(lit(0), "n_copies"))
    return df.withColumn("n_copies", copies).drop("n_copies")


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, preserving any null values in that row."""
    return _pick_row_per_key(df, keys, min_by, order_by)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, preserving any null values in that row."""
    return _pick_row_per_key(df, keys, max_by, order_by)


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 digest of a row, for tracking rows across batches."""
    return unhex(sha2(to_json(struct(*map(column, columns))), 256))


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_func, order_by
) -> DataFrame:
    values = struct(*(column(name) for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*map(column, df.columns))
