"""Stupid Backoff language model scoring (Brants et al., 2007) as a pipeline of tables.

    blocks    a few megabytes of documents per row, encoded as word hashes
    exploded  each block's distinct n-grams and their counts, sharded by hash
    counts    counts summed across all blocks: one sharded count table per order
    matches   exploded n-grams joined to the count table, shard by shard
    scores    matches joined back to their blocks and aggregated per document

The model is never broadcast or collected. N-grams are pre-aggregated per block, so frequent
words do not create hot keys, and each (block, shard) pair is shuffled as one packed row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, try_divide

from labledger.llm.batches import (
    enumerate_runs,
    flatten_bytes,
    doc_id_ddl,
    map_batches,
    find_run_starts,
    rebatch_by_text_size,
    text_or_empty,
)
from labledger.llm.columns import PassthroughColumns
from labledger.llm.packed import (
    KEY_BITS,
    pack_keys,
    encode_varints,
    unpack_keys,
    decode_varints,
)
from labledger.matching.graph import assign_unique_ids
from labledger.operators.columns import union_by_name
from labledger.operators.sizing import repartition_if_needed
from labledger.session import temporary_settings
from labledger.storage.scratch import materialize

# Every step materializes its output, so its shuffle files can be cleaned up when it finishes.
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Fibonacci hashing multiplier: the odd integer nearest 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PartitionConfig:
    """Block and shard sizes that control per-task memory use. They do not affect the scores."""

    block_bytes: int = 3 << 20
    words_per_shard: int = 1 << 20


@dataclass(frozen=True)
class NgramCounts:
    """One materialized count table per order, starting at 1, in ``2 ** shard_bits`` shards.

    An n-gram is keyed by its shard and a 48-bit hash within that shard, so about one in a hundred
    million collides with another n-gram and shares its count.
    """

    tables: tuple[DataFrame, ...]
    n_words: int
    shard_bits: int


def count_ngrams(
    docs: DataFrame, order: int = 3, layout: PartitionConfig = PartitionConfig()
) -> NgramCounts:
    """Count all n-grams of up to ``order`` words in ``docs``.

    Text is lowercased and split on ASCII whitespace. N-grams never span document boundaries.
    """
    with temporary_settings(docs.sparkSession, _LOW_DISK_CONF):
        blocks = _build_blocks(docs, layout)
        n_words, shard_bits = _size(blocks, layout)
        tables = (
            _build_count_table(_explode_ngrams(blocks, n, shard_bits), 1)
            for n in _ngram_orders(order)
        )
        return NgramCounts(
            tuple(materialize(t, "counts") for t in tables), n_words, shard_bits
        )


def score_documents(
    docs: DataFrame,
    counts: NgramCounts,
    backoff: float = 0.4,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unknown``, ``log10_score`` and ``perplexity`` per row.

    A word's score is the count of the longest known n-gram ending at that word, divided by the
    count of its context and multiplied by ``backoff`` for each context word dropped. An
    out-of-vocabulary word backs off once more and gets a count of 1. ``log10_score`` is the sum
    over all words in the text.

    Null or blank text has no words, a score of 0 and a null perplexity. Rows with null or duplicate
    IDs are scored individually. Other columns are ignored, and empty input returns no rows.
    """
    with temporary_settings(docs.sparkSession, _LOW_DISK_CONF):
        blocks = _build_blocks(docs, layout)
        matches = [
            _lookup_counts(
                _explode_ngrams(blocks, order, counts.shard_bits), table, order
            )
            for order, table in enumerate(counts.tables, start=1)
        ]
    scorer = _Scorer(
        len(matches), counts.shard_bits, counts.n_words, backoff, without_own=False
    )
    return _scored(blocks, matches, scorer)


def score_leave_one_out(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Score each row as ``score_documents`` does, using the counts from all other rows.

    Holding out a document stops it from predicting itself, although its duplicates still count.
    N-grams that occur only once cannot contribute to any score, so the count tables omit them.
    """
    with temporary_settings(docs.sparkSession, _LOW_DISK_CONF):
        blocks = _build_blocks(docs, layout)
        n_words, shard_bits = _size(blocks, layout)
        matches = []
        for n in reversed(_ngram_orders(order)):
            # The count table and the join reuse the same shuffle.
            exploded = _explode_ngrams(blocks, n, shard_bits)
            matches.append(
                _lookup_counts(exploded, _build_count_table(exploded, min_count=2), n)
            )
    return _scored(
        blocks, matches, _Scorer(order, shard_bits, n_words, backoff, without_own=True)
    )


def _build_blocks(docs: DataFrame, layout: PartitionConfig) -> DataFrame:
    rows = PassthroughColumns(docs, "doc_id", "text").rows.select(
        "doc_id", text_or_empty().alias("text")
    )
    fields = f"docs array<struct<{doc_id_ddl(rows)}, n_words long>>, n_words long"
    tokenize = partial(_tokenize_into_blocks, layout.block_bytes)
    blocks = map_batches(
        repartition_if_needed(rows),
        tokenize,
        f"{fields}, vocabulary binary, words binary",
    )
    return assign_unique_ids(blocks, "blocks").withColumnRenamed("id", "block")


def _explode_ngrams(blocks: DataFrame, order: int, shard_bits: int) -> DataFrame:
    explode = partial(_explode_blocks, order, shard_bits)
    return map_batches(
        blocks, explode, "block long, shard long, grams binary, counts binary"
    )


def _ngram_orders(order: int) -> range:
    if order < 1:
        raise ValueError("order must be at least 1")
    return range(1, order + 1)


def _size(blocks: DataFrame, layout: PartitionConfig) -> tuple[int, int]:
    """Return the total word count and the number of bits in a shard ID."""
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    return n_words, (n_words // layout.words_per_shard).bit_length()


def _build_count_table(exploded: DataFrame, min_count: int) -> DataFrame:
    def sum_counts(shard: pa.Table) -> pa.Table:
        sort_indices, ngrams = _argsort_hashes(unpack_keys(shard["grams"]))
        starts = find_run_starts(ngrams)
        ngrams = ngrams[starts]
        counts = decode_varints(shard["counts"])[sort_indices]
        counts = np.add.reduceat(counts, starts)
        packed = pack_keys(ngrams[counts >= min_count]), encode_varints(
            counts[counts >= min_count]
        )
        return pa.table([shard["shard"][:1], *packed], ["shard", "grams", "counts"])

    return exploded.groupBy("shard").applyInArrow(
        sum_counts, "shard long, grams binary, counts binary"
    )


def _lookup_counts(exploded: DataFrame, table: DataFrame, order: int) -> DataFrame:
    shards = exploded.groupBy("shard").cogroup(table.groupBy("shard"))
    joined = shards.applyInArrow(_join_shard, "block long, shard long, counts binary")
    return materialize(joined, "matches").withColumn("order", lit(order))


def _scored(blocks: DataFrame, matches: list[DataFrame], scorer: _Scorer) -> DataFrame:
    doc_id_field = doc_id_ddl(blocks.select(inline("docs")))
    schema = f"{doc_id_field}, n_words long, n_unknown long, log10_score double"
    by_block = blocks.groupBy("block").cogroup(union_by_name(matches).groupBy("block"))
    scores = by_block.applyInArrow(
        lambda block, block_matches: scorer.score(block, block_matches), schema
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _tokenize_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_text_size(batches, block_bytes):
        tokens = pc.ascii_split_whitespace(pc.utf8_lower(docs["text"]))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
        doc_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
        lengths = pa.array(np.bincount(doc_indices, minlength=len(docs)))
        doc_structs = pa.StructArray.from_arrays(
            [docs["doc_id"], lengths], ["doc_id", "n_words"]
        )
        hashes = map(
            xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)
        )
        yield pa.record_batch(
            {
                "docs": pa.ListArray.from_arrays([0, len(docs)], doc_structs),
                "n_words": [len(words)],
                "vocabulary": pack_keys(np.fromiter(hashes, np.uint64)),
                "words": encode_varints(words.indices.to_numpy()),
            }
        )


class _Block:
    """A decoded blocks-table row: each word's hash, document index and position in the document."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.doc_ids, lengths = row["docs"].flatten().flatten()
        self.lengths = lengths.to_numpy()
        self.words = unpack_keys(row["vocabulary"])[decode_varints(row["words"])]
        self.doc, self.place = enumerate_runs(self.lengths)

    def ngrams(self, order: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's last word index and its hash, whose high bits are the shard ID."""
        hashes = self.words * _HASH_MULTIPLIER
        for lag in range(1, order):
            hashes ^= hashes >> 32
            hashes[lag:] += self.words[:-lag]
            hashes *= _HASH_MULTIPLIER
        hashes >>= 64 - shard_bits - _shard_key_bits(shard_bits)
        ends = np.flatnonzero(self.place >= order - 1)
        return ends, hashes[ends]


def _argsort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable ``argsort`` indices and the sorted hashes.

    Sorting values is several times faster than ``argsort``, so the high bits are sorted with the
    index packed into the low bits. A second pass only has to resolve the few remaining ties.
    """
    index_bits = len(hashes).bit_length()
    overflow_bits = max(0, int(hashes.max(initial=0)).bit_length() + index_bits - 64)
    packed = np.sort(
        hashes >> overflow_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    sort_indices = (packed & (1 << index_bits) - 1).view(np.int64)
    nearly_sorted = hashes[sort_indices]
    tiebreak_indices = np.argsort(nearly_sorted, kind="stable")
    return sort_indices[tiebreak_indices], nearly_sorted[tiebreak_indices]


def _shard_key_bits(shard_bits: int) -> int:
    return min(KEY_BITS, 64 - shard_bits)


def _explode_blocks(
    order: int, shard_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, block_id in enumerate(batch["block"].to_pylist()):
            _, hashes = _Block(batch.slice(index, 1)).ngrams(order, shard_bits)
            ngrams, counts = np.unique(hashes, return_counts=True)
            shards = (ngrams >> _shard_key_bits(shard_bits)).astype(np.int64)
            starts = find_run_starts(shards)
            offsets = np.append(starts, len(ngrams))
            yield pa.record_batch(
                {
                    "block": np.full(len(starts), block_id),
                    "shard": shards[starts],
                    "grams": pack_keys(ngrams, offsets),
                    "counts": encode_varints(counts, offsets),
                }
            )


def _join_shard(wanted: pa.Table, table: pa.Table) -> pa.Table:
    """Left hash join ``wanted`` n-grams to their counts, preserving order. Missing ones get 0."""
    table_keys = unpack_keys(table["grams"])
    counts = np.append(decode_varints(table["counts"]), 0)
    indices = pc.index_in(unpack_keys(wanted["grams"]), pa.array(table_keys)).fill_null(
        len(table_keys)
    )
    offsets = flatten_bytes(wanted["grams"])[1] // (KEY_BITS // 8)
    matched_counts = encode_varints(counts[indices.to_numpy()], offsets)
    return wanted.select(["block", "shard"]).append_column("counts", matched_counts)


@dataclass(frozen=True)
class _Scorer:
    order: int
    shard_bits: int
    n_words: int
    backoff: float
    without_own: bool

    def score(self, row: pa.Table, matches: pa.Table) -> pa.Table:
        block = _Block(row.to_batches()[0])
        penalty = math.log10(self.backoff)
        matches = matches.sort_by("shard")
        counts = self._counts(block, matches, 1)
        is_unknown = counts == 0
        corpus_sizes = np.maximum(self.n_words - self.without_own * block.lengths, 1)
        scores = (
            np.log10(np.maximum(counts, 1) / corpus_sizes[block.doc])
            + penalty * is_unknown
        )
        for order in range(2, self.order + 1):
            context_counts = counts
            counts = self._counts(block, matches, order)
            scores += penalty * (block.place >= order - 1)
            seen = np.flatnonzero(counts)
            scores[seen] = np.log10(
                counts[seen] / np.maximum(context_counts[seen - 1], counts[seen])
            )
        n_docs = len(block.lengths)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_words": block.lengths,
                "n_unknown": np.bincount(block.doc[is_unknown], minlength=n_docs),
                "log10_score": np.bincount(block.doc, scores, n_docs).astype(
                    np.float64
                ),
            }
        )

    def _counts(self, block: _Block, matches: pa.Table, order: int) -> np.ndarray:
        """Return the count of the n-gram ending at each word."""
        ends, hashes = block.ngrams(order, self.shard_bits)
        sort_indices, hashes = _argsort_hashes(hashes)
        ends = ends[sort_indices]
        encoded_counts = matches.filter(pc.equal(matches["order"], order))["counts"]
        counts = np.repeat(
            decode_varints(encoded_counts),
            np.diff(find_run_starts(hashes), append=len(ends)),
        )
        if self.without_own:
            in_doc_counts = np.diff(
                find_run_starts(hashes, block.doc[ends]), append=len(ends)
            )
            counts = np.maximum(counts - np.repeat(in_doc_counts, in_doc_counts), 0)
        counts_by_word = np.zeros(len(block.words), np.int64)
        counts_by_word[ends] = counts
        return counts_by_word
