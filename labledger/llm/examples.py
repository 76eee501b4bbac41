"""Bounded, deterministic sampling of labelled texts for training classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from labledger.llm.batches import text_or_empty
from labledger.llm.columns import PassthroughColumns
from labledger.storage.scratch import materialize


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Materialize up to ``max_examples`` rows with ``text``, ``label`` and a random ``draw`` key.

    ``labels`` must have ``doc_id`` and ``label`` columns. Rows with a null ID or a label other than
    0 or 1 are ignored, and conflicting labels for an ID resolve to 1. Duplicate IDs yield a single
    example. Only the sampled IDs are broadcast, and only their texts are shuffled.
    """
    valid_labels = PassthroughColumns(labels, "doc_id", "label").rows.withColumn(
        "label", col("label").cast("int")
    )
    valid_labels = valid_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels = doc_labels.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    sampled = doc_labels.orderBy("draw").limit(max_examples)
    texts = PassthroughColumns(docs, "doc_id", "text").rows.join(
        broadcast(sampled), "doc_id"
    )
    examples = texts.groupBy("draw", "label").agg(F.max(text_or_empty()).alias("text"))
    return materialize(examples, "examples")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
