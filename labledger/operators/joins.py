"""Skew-aware joins from a large table to a lookup table.

Placeholder names and nulls can account for a third of all rows. A plain shuffle join would send
them all to one task.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from labledger.operators.sizing import (
    fits_broadcast,
    estimate_input_bytes,
    get_shuffle_partitions,
)

_SALT = "_salt"

# Each task's rows are divided into this many buckets. A key larger than one bucket is hot.
_PARTS_PER_TASK = 4
# Approximate input bytes to sample per bucket, enough to detect a key that fills one.
_SAMPLE_BYTES_PER_PART = 32 * 1024
# Streams cannot be sampled, so every key is salted into this many buckets.
_STREAMING_SALT_BUCKETS = 16
# A single task can cheaply sort this many rows per key, regardless of their share of the table.
_HARMLESS_ROWS = 50_000

# Cache of hot keys for recently sampled plans. A stale entry affects balance, not correctness.
_PLAN_CACHE_SIZE = 64
_hot_key_cache: deque[tuple[tuple, dict[int, float]]] = deque(maxlen=_PLAN_CACHE_SIZE)


@dataclass(frozen=True)
class SkewJoiner:
    """Join ``rows`` to one or more lookups on the join keys ``on``, salting hot keys.

    No broadcast hint is used: if either side fits the session's broadcast threshold, Spark is
    left to broadcast it. Otherwise, hot keys are detected by sampling. Their rows are salted
    across as many tasks as needed, and their lookup rows are replicated for each salt value.

    ``key_sample`` avoids computing ``rows`` for sampling: it is a cheaper DataFrame with a subset
    of the ``on`` columns and the same distribution. It affects balance only, never the result.
    """

    rows: DataFrame
    on: Sequence[str]
    key_sample: DataFrame | None = None

    def join(self, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Perform a null-safe ``left``, ``inner``, ``left_semi`` or ``left_anti`` join."""
        if fits_broadcast(lookup) or fits_broadcast(self.rows) or self._n_salts is None:
            return join_null_safe(self.rows, lookup, self.on, how)
        # Salting by partition ID spreads even identical rows and is stable across task retries.
        salted = self.rows.withColumn(_SALT, spark_partition_id() % self._n_salts)
        replicated = lookup.withColumn(
            _SALT, explode(sequence(lit(0), self._n_salts - 1))
        )
        return join_null_safe(salted, replicated, [*self.on, _SALT], how).drop(_SALT)

    @cached_property
    def _n_salts(self) -> Column | None:
        """The number of salt buckets for each key, or ``None`` if no key needs salting."""
        keys = (
            self.rows.select(*self.on) if self.key_sample is None else self.key_sample
        )
        if keys.isStreaming:
            return lit(_STREAMING_SALT_BUCKETS)
        key_hash = xxhash64(*keys.columns)
        n_buckets = _PARTS_PER_TASK * get_shuffle_partitions(self.rows.sparkSession)
        hashes_by_salt_count = defaultdict(list)
        for value, share in _estimate_hot_key_shares(
            keys.select(key_hash.alias("value")), n_buckets
        ).items():
            hashes_by_salt_count[2 ** math.ceil(math.log2(share * n_buckets))].append(
                value
            )
        cases = [
            when(key_hash.isin(hashes), n) for n, hashes in hashes_by_salt_count.items()
        ]
        return coalesce(*cases, lit(1)) if cases else None


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    key_sample: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a single ``lookup`` with null-safe keys, using ``SkewJoiner``."""
    return SkewJoiner(df, on, key_sample).join(lookup, how)


def semi_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    key_sample: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose join key exists in ``other``, using null-safe equality."""
    return join_lookup(df, other.select(*on).distinct(), on, "left_semi", key_sample)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an unsalted, null-safe equi-join that preserves the column order of ``left``."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def hot_key_condition(keys: DataFrame) -> Column | None:
    """Return a predicate matching the ``keys`` that would overload a task, or ``None`` if none would.

    It is based on a sample, so use it only to choose an execution strategy, never to determine
    a result.
    """
    if (n_rows := keys.count()) <= _HARMLESS_ROWS:
        return None
    key_hash = xxhash64(*keys.columns)
    n_buckets = _PARTS_PER_TASK * get_shuffle_partitions(keys.sparkSession)
    shares = _estimate_hot_key_shares(keys.select(key_hash.alias("value")), n_buckets)
    hot_hashes = [
        value for value, share in shares.items() if share * n_rows > _HARMLESS_ROWS
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def split_hot_keys(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` by ``hot_key_condition(keys)`` into regular rows and hot-key rows (or ``None``)."""
    is_hot = hot_key_condition(keys)
    return (df, None) if is_hot is None else (df.filter(~is_hot), df.filter(is_hot))


def _estimate_hot_key_shares(key_hashes: DataFrame, n_buckets: int) -> dict[int, float]:
    """Estimate from a sample the share of each key hash with over ``1 / n_buckets`` of the rows."""
    sample_bytes = n_buckets * _SAMPLE_BYTES_PER_PART
    input_bytes = estimate_input_bytes(key_hashes)
    cache_key = key_hashes.semanticHash(), input_bytes, n_buckets
    if (shares := dict(_hot_key_cache.copy()).get(cache_key)) is not None:
        return shares
    sample = (
        key_hashes.sample(sample_bytes / input_bytes, seed=0)
        if sample_bytes < input_bytes < math.inf
        else key_hashes
    )
    counts = sample.rollup("value").count()
    top_counts = dict(counts.orderBy(desc("count")).take(n_buckets + 1))
    total = top_counts.pop(None, 0)
    shares = {
        value: count / total
        for value, count in top_counts.items()
        if count * n_buckets > total
    }
    _hot_key_cache.append((cache_key, shares))
    return shares
