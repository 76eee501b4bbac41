"""Pack documents into training sequences with first-fit decreasing bin packing.

Documents are tokenized once and split into pieces that fit in a sequence. They are hashed into
groups of a target size, and each group is packed independently, using a tournament tree to track
the remaining capacity of its sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from labledger.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    enumerate_runs,
    doc_id_ddl,
    map_batches,
    rebatch_by_text_size,
    text_or_empty,
)
from labledger.llm.columns import PassthroughColumns
from labledger.llm.tokens import load_encoder, broadcast_tokenizer
from labledger.operators.sizing import repartition_if_needed
from labledger.session import limit_python_batch_size
from labledger.storage.scratch import materialize
from labledger.storage.shipping import ship_library

_ENCODE_BATCH_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer: str | None = None,
    end_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Split documents with ``split_into_pieces`` and assign them to sequences with ``pack_pieces``."""
    return pack_pieces(
        split_into_pieces(docs, capacity, tokenizer, end_id), capacity, seed=seed
    )


def split_into_pieces(
    docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split after every ``capacity`` tokens.

    Each piece has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``,
    its ``ids`` as little-endian 32-bit integers, and ``ticket``, the document's grouping key for
    ``pack_pieces``. A null or empty text yields only ``end_id``. Rows with a null or duplicate id
    are processed normally. Other columns are ignored, and empty input gives empty output.
    """
    df = PassthroughColumns(docs, "doc_id", "text").rows.select(
        "doc_id", text_or_empty().alias("text")
    )
    df = repartition_if_needed(df).withColumn("identity", xxhash64("doc_id", "text"))
    tokenize_fn = partial(
        _tokenize_into_pieces,
        broadcast_tokenizer(docs.sparkSession, tokenizer),
        capacity,
        end_id,
    )
    fields = (
        "start long, length long, ids binary, doc_tokens long, identity long, copy long"
    )
    pieces = map_batches(df, tokenize_fn, f"{doc_id_ddl(df)}, {fields}")
    # Salt the grouping key of duplicate rows so that they cannot skew a single group.
    salt = when(col("copy") > 0, struct("copy", spark_partition_id()))
    return pieces.withColumn("ticket", xxhash64("identity", salt)).drop(
        "identity", "copy"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, group_size: int = 8192, seed: int = 0
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, and drop ``ticket``.

    Pieces with the same ``ticket`` hash to the same group of about ``group_size`` pieces. Each
    sequence is filled contiguously from 0 to at most ``capacity``; sequence ids are unique but not
    consecutive. Pieces of equal ``length`` are placed in ``ticket`` order, so the result is
    independent of partitioning unless there are duplicate rows. All other columns pass through.
    """
    ship_library(pieces.sparkSession)
    passthrough = PassthroughColumns(pieces, "ticket", "start", "length")
    with limit_python_batch_size(pieces.sparkSession):
        materialized_df = materialize(passthrough.rows, "pieces")
    n_groups = materialized_df.count() // group_size + 1
    group_id = pmod(xxhash64(lit(seed), "ticket"), lit(n_groups))
    grouped_df = materialized_df.withColumn("group", group_id)

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("ticket", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), capacity)
        sequence_ids = bins * n_groups + table["group"].to_numpy()
        return table.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    schema = StructType(
        [*grouped_df.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    packed_df = grouped_df.groupBy("group").applyInArrow(pack_group, schema)
    return passthrough.restored(packed_df, "sequence_id", "offset").drop("ticket")


def assemble_sequences(
    packed_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    The ids are padded to ``capacity`` unless ``n_tokens`` is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed_df.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = concat(_concat_binary(col("pieces.ids")), padding).alias("ids")
    return sequences.select(
        "sequence_id", "n_tokens", col("pieces.offset").alias("offsets"), ids
    )


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset in that bin. Equal-length items keep their order.

    The leaves of a tournament tree hold each bin's free space and each internal node holds the
    maximum of its subtree, so the first bin that fits is found in logarithmic time.
    """
    if len(lengths) and lengths.max() > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[item], offsets[item] = node - n_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _tokenize_into_pieces(
    tokenizer: Broadcast[str],
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    seen_counts: Counter[int] = Counter()
    for batch in rebatch_by_text_size(batches, _ENCODE_BATCH_BYTES):
        duplicate_indices = []
        for doc_hash in batch["identity"].to_pylist():
            duplicate_indices.append(seen_counts[doc_hash])
            seen_counts[doc_hash] += 1
        ids, offsets = load_encoder(tokenizer.value).ids(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        doc_idx, piece_idx = enumerate_runs(-(-doc_tokens // capacity))
        lengths = np.minimum(capacity, doc_tokens[doc_idx] - piece_idx * capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                "doc_tokens": doc_tokens[doc_idx],
                "identity": batch["identity"].take(doc_idx),
                "copy": np.array(duplicate_indices)[doc_idx],
            }
        )
    pa.default_memory_pool().release_unused()


def _concat_binary(parts: Column) -> Column:
    return aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))
