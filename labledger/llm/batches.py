"""Helpers for processing Arrow text batches in size-bounded chunks within a task.

Variable-length sequences are stored as one flat array plus ``offsets``: sequence ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from labledger.storage.shipping import ship_library

TEXT_BATCH_BYTES = 1 << 20

_WHITESPACE_PATTERNS = {str: re.compile(r"[ \t-\r]"), bytes: re.compile(rb"[ \t-\r]")}


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column as an Arrow UDF, treating null as empty."""
    ship_library(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(pc.binary_length(texts).to_numpy(), TEXT_BATCH_BYTES)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter that uses it.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(text_or_empty())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def doc_id_ddl(docs: DataFrame) -> str:
    """Return the DDL definition of the ``doc_id`` field for use in an output schema."""
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into batches with about ``n_bytes`` of ``text`` each."""
    for batch in batches:
        for chunk in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), n_bytes):
            yield batch[chunk]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def iter_text_chunks(text: AnyStr, size: int) -> Iterator[AnyStr]:
    """Yield all of ``text`` in chunks, each ending at the first ASCII whitespace after ``size``."""
    start = 0
    while match := _WHITESPACE_PATTERNS[type(text)].search(text, start + size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal values in all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a contiguous array as a zero-copy Arrow binary array with one element per sequence."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
