"""Document quality classifier: a small byte-level convolutional network over full documents.

Each text is split into overlapping chunks. Every chunk passes through a convolution, max pooling
and a hidden layer, and the hidden activations are averaged over chunks to give one probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from labledger.llm.batches import enumerate_runs, flatten_bytes, apply_text_udf
from labledger.llm.columns import PassthroughColumns
from labledger.llm.examples import sample_labelled_examples, sigmoid
from labledger.operators.sizing import repartition_if_needed

FILTER_WIDTH = 4
CHUNK_BYTES = 72
# Adjacent chunks overlap by more than the filter width, so no byte window is lost at a boundary.
CHUNK_STRIDE = 64

_PADDING_ID = 256
_N_POSITIONS = CHUNK_BYTES - FILTER_WIDTH + 1
# Small enough for a batch's feature maps to fit in the CPU cache.
_CHUNKS_PER_BATCH = 48
_CHUNKS_PER_AGGREGATION = 128 * _CHUNKS_PER_BATCH


@dataclass(frozen=True)
class TrainingConfig:
    """Network size, training schedule and size limits for the training sample."""

    max_examples: int = 4000
    max_bytes: int = 32 << 20
    n_filters: int = 32
    n_hidden: int = 16
    steps: int = 500
    documents_per_step: int = 32
    chunks_per_document: int = 8
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class ByteCNN:
    """Byte-level CNN. ``filters`` is indexed by (kernel position, byte value, filter)."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_filters: int, n_hidden: int, rng: np.random.Generator
    ) -> ByteCNN:
        weights = (
            rng.normal(0, 0.1, (FILTER_WIDTH, _PADDING_ID + 1, n_filters)),
            rng.normal(0, n_filters**-0.5, (n_filters, n_hidden)),
            np.zeros(n_hidden),
            np.zeros(n_hidden),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(texts)
        last_start = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        n_chunks = -(-last_start // CHUNK_STRIDE) + 1
        text_idx, chunk_idx = enumerate_runs(n_chunks)
        starts = offsets[text_idx] + np.minimum(
            chunk_idx * CHUNK_STRIDE, last_start[text_idx]
        )
        ends = offsets[text_idx + 1]
        chunk_logits = np.empty(len(text_idx))
        for batch_start in range(0, len(text_idx), _CHUNKS_PER_AGGREGATION):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_AGGREGATION)
            chunk_logits[batch] = self._votes(data, starts[batch], ends[batch])
        return sigmoid(
            np.bincount(text_idx, chunk_logits) / n_chunks + self.output_bias
        )

    def loss_and_gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean log loss and its gradients. All documents must have equal chunk counts."""
        feature_maps = self._responses(chunks)
        pooled = feature_maps.max(0)
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        logits = (activations @ self.output).reshape(len(labels), -1).mean(
            1
        ) + self.output_bias
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))

        n_chunks, n_filters = pooled.shape
        grad_chunk_logits = (
            np.repeat(sigmoid(logits) - labels, n_chunks // len(labels)) / n_chunks
        )
        grad_hidden = np.outer(grad_chunk_logits, self.output) * (1 - activations**2)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        positions = np.arange(_N_POSITIONS, dtype=np.uint8)[:, None, None]
        max_positions = ((feature_maps == pooled) * positions).max(0)
        grad_filters = np.empty_like(self.filters)
        for kernel_pos, grad in enumerate(grad_filters):
            input_bytes = chunks[
                max_positions + kernel_pos, np.arange(n_chunks)[:, None]
            ]
            flat_idx = (input_bytes * n_filters + np.arange(n_filters)).ravel()
            grad[:] = np.bincount(flat_idx, grad_pooled, grad.size).reshape(grad.shape)
        output_grads = [
            grad_chunk_logits @ activations,
            grad_chunk_logits.sum(keepdims=True),
        ]
        return loss, [
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            *output_grads,
        ]

    def _votes(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each chunk's contribution to the logit of its text."""
        pooled = np.empty((len(starts), len(self.hidden)))
        for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            pooled[batch] = self._responses(
                _extract_chunks(data, starts[batch], ends[batch])
            ).max(0)
        return np.tanh(pooled @ self.hidden + self.hidden_bias) @ self.output

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Convolve the one-hot encoded bytes into feature maps of shape (position, chunk, filter)."""
        feature_maps = self.filters[0].take(chunks[:_N_POSITIONS], 0)
        for kernel_pos in range(1, FILTER_WIDTH):
            feature_maps += self.filters[kernel_pos].take(
                chunks[kernel_pos : kernel_pos + _N_POSITIONS], 0
            )
        return feature_maps


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteCNN:
    """Fit the model to the binary ``label`` that ``labels`` assigns to each ``doc_id``.

    Training uses a seeded sample of at most ``max_examples`` full texts and ``max_bytes`` bytes,
    with the raw bytes as the only features. Null labels and ids are ignored. If the sample lacks
    either class, the model predicts the smoothed positive rate, which is 0.5 for an empty sample.
    """
    rng = np.random.default_rng(config.seed)
    model = ByteCNN.untrained(config.n_filters, config.n_hidden, rng)
    examples = sample_labelled_examples(docs, labels, config.max_examples, config.seed)
    sample = _limit_total_bytes(examples, config.max_bytes).toArrow().sort_by("draw")
    targets = sample["label"].to_numpy()
    if 0 < targets.sum() < len(targets):
        _train(model, *flatten_bytes(sample["text"]), targets, config, rng)
    # Training uses class-balanced sampling, so adjust the bias to restore the true class prior.
    model.output_bias[:] += np.log(
        (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
    )
    return model


def score_quality(docs: DataFrame, model: ByteCNN) -> DataFrame:
    """Add ``score``, the probability of label 1, to every row.

    Texts are never truncated. A null or empty text is scored as one chunk of padding. Identical
    texts get identical scores, an existing ``score`` column is replaced, and empty input gives
    empty output.
    """
    spark = docs.sparkSession
    passthrough = PassthroughColumns(docs, "text")
    score = apply_text_udf(
        spark, lambda texts: pa.array(model.probabilities(texts)), "double"
    )
    return passthrough.restored(
        repartition_if_needed(passthrough.rows).withColumn("score", score), "score"
    )


def _limit_total_bytes(examples: DataFrame, max_bytes: int) -> DataFrame:
    eligible_df = examples.filter(octet_length("text") <= max_bytes)
    sizes = sorted(eligible_df.select("draw", octet_length("text")).collect())
    running_totals = accumulate(size for _, size in sizes)
    selected_keys = [
        key for (key, _), total in zip(sizes, running_totals) if total <= max_bytes
    ]
    return (
        eligible_df.filter(col("draw") <= selected_keys[-1])
        if selected_keys
        else eligible_df
    )


def _train(
    model: ByteCNN,
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train with Adam, resampling random chunks each step to estimate each document's mean logit."""
    sampling_probs = 0.5 / np.bincount(labels)[labels]
    last_start = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    moments = [np.zeros((2, *weights.shape)) for weights in model.weights]
    for step in range(1, config.steps + 1):
        batch_idx = rng.choice(len(labels), config.documents_per_step, p=sampling_probs)
        text_idx = np.repeat(batch_idx, config.chunks_per_document)
        starts = offsets[text_idx] + rng.integers(last_start[text_idx] + 1)
        chunks = _extract_chunks(data, starts, offsets[text_idx + 1])
        _, gradients = model.loss_and_gradients(chunks, labels[batch_idx])
        lr = config.learning_rate * min(1, 2 * (1 - step / config.steps))
        for weights, gradient, (exp_avg, exp_avg_sq) in zip(
            model.weights, gradients, moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            weights -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
            )


def _extract_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the bytes as a (position, chunk) array, padded past the end of each chunk's text."""
    positions = starts + np.arange(CHUNK_BYTES)[:, None]
    chunks = np.full(positions.shape, _PADDING_ID, np.intp)
    is_text = positions < ends
    chunks[is_text] = data[positions[is_text]]
    return chunks
