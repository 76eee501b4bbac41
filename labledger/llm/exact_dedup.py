"""Exact deduplication by progressive refinement, in built-in functions only.

Documents are grouped by length, those that share a length by a hash of their beginning, and
only those that still have company are hashed in full. All others are known to be unique, and
their texts are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    col,
    left,
    lit,
    octet_length,
    replace,
    sha2,
    unhex,
    xxhash64,
)

from labledger.llm.batches import text_or_empty
from labledger.llm.columns import PassthroughColumns
from labledger.llm.groups import (
    DEDUP_COLUMNS,
    select_representatives,
    split_by_candidate_keys,
)
from labledger.matching.graph import assign_unique_ids
from labledger.operators.joins import join_lookup
from labledger.storage.scratch import materialize

ASCII_WHITESPACE = " \t\n\v\f\r"


def remove_whitespace(text: Column) -> Column:
    return reduce(lambda rest, blank: replace(rest, lit(blank)), ASCII_WHITESPACE, text)


def mark_exact_duplicates(docs: DataFrame, prefix_length: int = 64) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row of ``docs``.

    Texts are equal when they are identical without ASCII white space, so null, empty and blank
    texts are one group. The longest original text stays, then the smallest ``doc_id``; a null id
    comes last. Exactly one row of a group is kept, even among repeated rows. Texts count whole,
    however long: ``prefix_length`` changes the work, never the result. Columns with the names of
    the added ones are replaced, and an empty table stays empty.
    """
    carried = PassthroughColumns(docs, "doc_id", "text")
    return carried.restored(
        _mark_duplicate_groups(carried.rows, prefix_length), *DEDUP_COLUMNS
    )


def drop_exact_duplicates(docs: DataFrame, prefix_length: int = 64) -> DataFrame:
    """The rows that ``mark_exact_duplicates`` keeps, with their columns unchanged."""
    carried = PassthroughColumns(docs, "doc_id", "text")
    return carried.restored(
        _mark_duplicate_groups(carried.rows, prefix_length).filter("kept")
    )


def _mark_duplicate_groups(rows: DataFrame, prefix_length: int) -> DataFrame:
    rows = rows.withColumn("content", remove_whitespace(text_or_empty()))
    length = octet_length("content")
    prefix_hash = xxhash64(length, left("content", lit(prefix_length)))
    outlines = materialize(
        rows.select(length, prefix_hash).toDF("length", "key"), "outlines"
    )

    same_length = join_lookup(
        outlines, _find_duplicate_keys(outlines, "length"), ["length"], "left_semi"
    )
    survivors, unique = split_by_candidate_keys(
        rows, prefix_hash, _find_duplicate_keys(same_length, "key")
    )
    hashed = survivors.withColumn("content", unhex(sha2("content", 256)))
    judged = select_representatives(
        assign_unique_ids(hashed, "survivors"), "content", -char_length(text_or_empty())
    )

    alone = {"keep_id": col("doc_id"), "group_size": lit(1), "kept": lit(True)}
    unique = unique.drop("content").withColumns(alone)
    return judged.select(unique.columns).union(unique)


def _find_duplicate_keys(outlines: DataFrame, name: str) -> DataFrame:
    return materialize(
        outlines.groupBy(name).count().filter("count > 1").select(name), "shared"
    )
