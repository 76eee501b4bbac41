"""Bloom filter pre-filtering of rows against a large key set, without shuffling the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)

from labledger.storage.scratch import materialize

# Default size limit for the Bloom filter, in 64-bit words. It is bounded because it is broadcast.
MAX_BLOOM_WORDS = 1 << 22
_KEYS_PER_WORD = 4


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame, max_words: int = MAX_BLOOM_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on ``key``, without shuffling it.

    ``keys`` is a materialized table with 64-bit hashes in a ``key`` column, used to build a Bloom
    filter of bounded size. There are no false negatives. The false positive rate is about 1% and
    increases beyond 16 million keys, which affects only performance.
    """
    n_words = min(keys.count() // _KEYS_PER_WORD + 1, max_words)
    word_index = pmod(shiftright("_key", 18), lit(n_words))
    bits = (
        expr(f"shiftleft(1L, int(shiftright(_key, {shift}) & 63))")
        for shift in (0, 6, 12)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    keys = keys.select(col("key").alias("_key"))
    bloom_filter = keys.groupBy(word_index.alias("_slot")).agg(
        bit_or(mask).alias("_word")
    )
    keyed = df.withColumn("_key", explode(array(key)))
    keyed = keyed.join(
        broadcast(materialize(bloom_filter, "sieve")),
        word_index == col("_slot"),
        "left",
    )
    might_match = zeroifnull("_word").bitwiseAND(mask) == mask
    temp_cols = ("_key", "_slot", "_word")
    return keyed.filter(might_match).drop(*temp_cols), keyed.filter(~might_match).drop(
        *temp_cols
    )
