"""Per-section token counts for documents, attributed using token offset mappings.

Encoding sections separately produces different tokens from those a model will see. Instead, each
document is encoded once in full, and its token character spans are interval-joined with its
section spans. A token that crosses a section boundary is allocated according to ``rule``:

    first     to the first section it overlaps
    last      to the last section it overlaps
    majority  to the section containing most of its characters; ties go to the first

The ``count_by_*`` functions return one row per section: ``doc_id``, the zero-based ``section``
index, its ``name``, its ``start`` and ``end`` in code points, ``n_tokens``, how many of those cross
a boundary (``n_crossing``), and ``doc_tokens``. A document with no sections, or with tokens outside
all sections, also gets a null-section row for those, so ``n_tokens`` always sums to ``doc_tokens``.

Null texts are treated as empty, and long texts are not truncated. Rows with null or duplicate ids
are counted independently. Other columns are ignored, and empty input returns no rows. A document's
tokens and sections are already in the same task, so the join needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, char_length, concat_ws, lit

from labledger.llm.batches import (
    lengths_to_offsets,
    enumerate_runs,
    doc_id_ddl,
    map_batches,
    find_run_starts,
    rebatch_by_text_size,
    text_or_empty,
)
from labledger.llm.columns import PassthroughColumns
from labledger.llm.tokens import load_encoder, broadcast_tokenizer
from labledger.operators.sizing import repartition_if_needed

ALLOCATION_RULES = ("first", "last", "majority")
LINE_PATTERN = r"[^\n]*\n|[^\n]+"

Span = tuple[str | None, int, int]

_ENCODE_BATCH_BYTES = 2 << 20
_SECTION_FIELDS_DDL = (
    "section long, name string, start long, end long, n_tokens long, n_crossing long"
)


def count_by_pattern(
    docs: DataFrame,
    pattern: str = LINE_PATTERN,
    rule: str = "majority",
    tokenizer: str | None = None,
) -> DataFrame:
    """Count tokens per regex match, naming each section after the match's last named group."""
    find_matches = re.compile(pattern).finditer

    def find_match_spans(text: str, _: None) -> list[Span]:
        return [(match.lastgroup, *match.span()) for match in find_matches(text)]

    rows = PassthroughColumns(docs, "doc_id", "text").rows
    return _count_section_tokens(
        rows, text_or_empty(), lit(0), find_match_spans, rule, tokenizer
    )


def count_by_spans(
    docs: DataFrame, spans: str, rule: str = "majority", tokenizer: str | None = None
) -> DataFrame:
    """Count tokens per element of the ``spans`` column, an array of ``name, start, end`` structs.

    Sections are numbered in order of start offset. Spans with a null bound are ignored, and the
    rest are clipped to the text and trimmed so they do not overlap earlier spans.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    return _count_section_tokens(
        passthrough.rows,
        text_or_empty(),
        passthrough.column(spans),
        _clip_spans,
        rule,
        tokenizer,
    )


def count_by_fields(
    records: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "majority",
    tokenizer: str | None = None,
) -> DataFrame:
    """Count tokens per field after concatenating the non-null ``fields`` with ``separator``."""
    passthrough = PassthroughColumns(records, "doc_id")
    values = [passthrough.column(name).cast("string") for name in fields]

    def build_field_spans(_: str, lengths: list[int | None]) -> list[Span]:
        spans, start = [], 0
        for name, length in zip(fields, lengths):
            if length is not None:
                spans.append((name, start, start + length))
                start += length + len(separator)
        return spans

    text = concat_ws(separator, *values)
    lengths = array(*map(char_length, values))
    return _count_section_tokens(
        passthrough.rows, text, lengths, build_field_spans, rule, tokenizer
    )


def allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Count each section's fully contained tokens and the crossing tokens ``rule`` assigns to it.

    Tokens and sections are both sorted, so the interval join takes four binary searches per
    section, and only boundary tokens are expanded into (token, section) pairs.
    """
    overlap_start = np.searchsorted(token_ends, section_starts, "right")
    overlap_stop = np.where(
        section_ends > section_starts,
        np.searchsorted(token_starts, section_ends, "left"),
        overlap_start,
    )
    inside_start = np.minimum(
        np.searchsorted(token_starts, section_starts, "left"), overlap_stop
    )
    inside_stop = np.clip(
        np.searchsorted(token_ends, section_ends, "right"), inside_start, overlap_stop
    )

    boundary_idx, offset = enumerate_runs(
        np.concatenate([inside_start - overlap_start, overlap_stop - inside_stop])
    )
    token_idx = np.concatenate([overlap_start, inside_stop])[boundary_idx] + offset
    section_idx = boundary_idx % max(len(section_starts), 1)
    overlap_chars = np.minimum(token_ends[token_idx], section_ends[section_idx])
    overlap_chars -= np.maximum(token_starts[token_idx], section_starts[section_idx])
    sort_key = {"first": section_idx, "last": -section_idx, "majority": -overlap_chars}[
        rule
    ]
    order = np.lexsort((section_idx, sort_key, token_idx))
    assigned_sections = section_idx[order[find_run_starts(token_idx[order])]]
    return inside_stop - inside_start, np.bincount(
        assigned_sections, minlength=len(section_starts)
    )


def _count_section_tokens(
    rows: DataFrame,
    text: Column,
    layout: Column,
    sections_of: Callable[..., list[Span]],
    rule: str,
    tokenizer: str | None,
) -> DataFrame:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ALLOCATION_RULES)}")
    docs = repartition_if_needed(
        rows.select("doc_id", text.alias("text"), layout.alias("layout"))
    )
    count_tokens = partial(
        _count_tokens_in_batches,
        broadcast_tokenizer(rows.sparkSession, tokenizer),
        sections_of,
        rule,
    )
    return map_batches(
        docs,
        count_tokens,
        f"{doc_id_ddl(docs)}, {_SECTION_FIELDS_DDL}, doc_tokens long",
    )


def _clip_spans(text: str, spans: list[dict | None] | None) -> list[Span]:
    valid_spans = [
        span
        for span in spans or ()
        if span and None not in (span["start"], span["end"])
    ]
    sections, end = [], 0
    for span in sorted(valid_spans, key=lambda span: span["start"]):
        start = min(max(span["start"], end), len(text))
        end = min(max(span["end"], start), len(text))
        sections.append((span["name"], start, end))
    return sections


def _count_tokens_in_batches(
    tokenizer: Broadcast[str],
    sections_of: Callable[..., list[Span]],
    rule: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_text_size(batches, _ENCODE_BATCH_BYTES):
        texts = docs["text"].to_pylist()
        sections = list(map(sections_of, texts, docs["layout"].to_pylist()))
        doc_idx, section_idx = enumerate_runs(np.array(list(map(len, sections))))
        spans = [span for doc_sections in sections for span in doc_sections]
        starts, ends = np.array([span[1:] for span in spans], np.int64).reshape(-1, 2).T
        doc_offsets = lengths_to_offsets(list(map(len, texts)))[doc_idx]

        *token_spans, token_offsets = load_encoder(tokenizer.value).spans(docs["text"])
        n_inside, n_crossing = allocate_tokens(
            *token_spans, doc_offsets + starts, doc_offsets + ends, rule
        )
        n_tokens = n_inside + n_crossing
        doc_tokens = np.diff(token_offsets)
        n_outside = doc_tokens - np.bincount(doc_idx, n_tokens, len(docs)).astype(
            np.int64
        )
        remainder_idx = np.flatnonzero(
            (n_outside > 0) | (np.bincount(doc_idx, minlength=len(docs)) == 0)
        )

        section_fields = {
            "section": section_idx,
            "name": pa.array([span[0] for span in spans], pa.string()),
        }
        section_fields = pa.record_batch(
            section_fields | {"start": starts, "end": ends}
        )
        null_fields = section_fields.take(pa.nulls(len(remainder_idx), pa.int64()))
        for row_idx, fields, counts in (
            (doc_idx, section_fields, [n_tokens, n_crossing]),
            (
                remainder_idx,
                null_fields,
                [n_outside[remainder_idx], np.zeros_like(remainder_idx)],
            ),
        ):
            columns = [
                docs["doc_id"].take(row_idx),
                *fields.columns,
                *counts,
                doc_tokens[row_idx],
            ]
            names = [
                "doc_id",
                *fields.column_names,
                "n_tokens",
                "n_crossing",
                "doc_tokens",
            ]
            yield pa.record_batch(columns, names)
