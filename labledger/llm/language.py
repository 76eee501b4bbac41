"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training uses every labelled document. The model is a matrix of log-probabilities by language
and hash bucket, so its size is bounded by the parameters. It is broadcast, and each task
multiplies it with the sparse n-gram counts of a batch of texts.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from labledger.llm.batches import (
    TEXT_BATCH_BYTES,
    lengths_to_offsets,
    enumerate_runs,
    map_batches,
    apply_text_udf,
    iter_text_chunks,
    rebatch_by_text_size,
)
from labledger.llm.columns import PassthroughColumns
from labledger.operators.sizing import repartition_if_needed

UNDETERMINED_LANGUAGE = "und"

_SPACE_CODE_POINT = ord(" ")
_CHARACTERS_AT_ONCE = 1 << 18
# Odd 32-bit constant derived from the golden ratio, for multiplicative (Fibonacci) hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets.

    Texts are lower-cased, and each run of ASCII non-letters is collapsed to a single space.
    """

    longest: int = 4
    bits: int = 18

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    def counts(
        self, texts: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse (rows, offsets, buckets) matrices that sum to the count matrix of ``texts``.

        Texts are processed in chunks, each prefixed with the tail of the previous one. N-grams that
        lie within that overlap, or run past the chunk's end, get the sentinel bucket ``n_buckets``.
        """
        padded = list(map(_lowercase_and_pad, texts))
        tails, end = dict.fromkeys(range(len(texts)), ""), 0
        while tails:
            start, end = end, end + _CHARACTERS_AT_ONCE
            chunks = [tail + padded[row][start:end] for row, tail in tails.items()]
            code_points, offsets = _to_code_points(chunks)
            rows, tail_lengths = np.array(
                [(row, len(tail)) for row, tail in tails.items()]
            ).T
            for shift, buckets in enumerate(self._buckets(code_points, offsets)):
                chunk_idx, position = enumerate_runs(
                    np.maximum(tail_lengths - shift, 0)
                )
                buckets[offsets[chunk_idx] + position] = self.n_buckets
                yield rows, offsets, buckets
            tails = {
                row: "".join(map(chr, code_points[lo:hi][-self.longest :]))
                for row, (lo, hi) in zip(tails, pairwise(offsets.tolist()))
                if end < len(padded[row])
            }

    def _buckets(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the bucket of the n-gram starting at each position."""
        hashes = np.zeros(len(code_points), np.uint32)
        for shift in range(min(self.longest, len(code_points))):
            hashes ^= hashes >> 15
            hashes[: len(hashes) - shift] += code_points[shift:]
            hashes *= _HASH_MULTIPLIER
            buckets = (hashes >> (32 - self.bits)).astype(np.intp)
            for from_end in range(1, shift + 1):
                buckets[np.maximum(offsets[1:] - from_end, offsets[:-1])] = (
                    self.n_buckets
                )
            yield buckets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier.

    ``log_likelihoods`` has one row per language and one column per bucket, including the sentinel.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    grams: CharNgramHasher

    def predict(self, texts: pa.Array) -> pa.StructArray:
        strings = texts.to_pylist()
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            logits = np.zeros((len(self.languages), len(texts)))
            for rows, offsets, buckets in self.grams.counts(strings):
                for total, weights in zip(logits, self.log_likelihoods):
                    total[rows] += np.add.reduceat(
                        weights.take(buckets), offsets[:-1], dtype=np.float64
                    )
            # Every n-gram length covers the same characters, so average to avoid overconfidence.
            logits = logits / self.grams.longest + self.log_priors[:, None]
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in strings], bool
            )
            best_idx = np.where(has_letter, logits.argmax(0), best_idx)
            scores = has_letter / np.exp(logits - logits.max(0)).sum(0)
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    grams: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit the model on the full ``text`` and the ``lang`` of all rows where both are non-null.

    Rows are not deduplicated. With no training rows, the model has no languages. More than
    ``max_languages`` distinct labels raise ``ValueError``, since the model has to be broadcast.
    """
    input_df = PassthroughColumns(docs, "lang", "text").rows
    labelled_df = input_df.select(
        *(col(name).cast("string") for name in ("lang", "text"))
    ).dropna()
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")

    count_fn = partial(_count_ngram_buckets, grams, list(doc_counts))
    partial_counts = map_batches(
        repartition_if_needed(labelled_df),
        count_fn,
        "language long, bucket long, n long",
    )
    totals = partial_counts.groupBy("language", "bucket").agg(F.sum("n")).toArrow()
    language, bucket, n = (values.to_numpy() for values in totals.columns)
    counts = np.zeros((len(doc_counts), grams.n_buckets + 1), np.float32)
    counts[language, bucket] = n

    # Buckets unseen in every language carry no information, so their weight stays zero.
    is_used = counts.any(0)
    smoothed = counts[:, is_used] + smoothing
    counts[:, is_used] = np.log(smoothed / smoothed.sum(1, np.float64, keepdims=True))
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        tuple(doc_counts), np.log(priors / priors.sum()), counts, grams
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score`` to every row, using the full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the first language in sort order. Duplicate rows get identical
    results, existing columns with the output names are replaced, and empty input gives empty output.
    """
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restored(
        _add_predictions(passthrough.rows, model), "lang_pred", "score"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows that score at least ``min_score`` and set ``lang`` to the predicted language.

    Texts that are null or contain no letters are always dropped. If the model has no languages,
    all other rows are returned unchanged.
    """
    passthrough = PassthroughColumns(docs, "lang", "text")
    if not model.languages:
        return passthrough.restored(
            passthrough.rows.filter(col("text").rlike(r"\p{L}"))
        )
    is_accepted = (col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        col("score") >= min_score
    )
    accepted_df = _add_predictions(passthrough.rows, model).filter(is_accepted)
    added_cols = [] if "lang" in docs.columns else ["lang"]
    return passthrough.restored(
        accepted_df.withColumn("lang", col("lang_pred")), *added_cols
    )


def _add_predictions(df: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return_type = "struct<lang_pred: string, score: double>"
    prediction = apply_text_udf(
        df.sparkSession, lambda texts: broadcast_model.value.predict(texts), return_type
    )
    return (
        repartition_if_needed(df)
        .withColumn("prediction", prediction)
        .select(*df.columns, "prediction.*")
    )


def _count_ngram_buckets(
    grams: CharNgramHasher, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(grams.n_buckets + 1, np.int64))
    for batch in rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for *_, buckets in grams.counts(texts.to_pylist()):
                np.add.at(counts[lang], buckets, 1)
    for lang, bucket_counts in counts.items():
        used_buckets = np.flatnonzero(bucket_counts[:-1])
        lang_idx = np.full(len(used_buckets), languages.index(lang))
        yield pa.record_batch(
            {
                "language": lang_idx,
                "bucket": used_buckets,
                "n": bucket_counts[used_buckets],
            }
        )


def _lowercase_and_pad(text: str) -> str:
    return "".join(
        [" ", *map(str.lower, iter_text_chunks(text, _CHARACTERS_AT_ONCE)), " "]
    )


def _to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts``, which must be non-empty, and their offsets.

    Each run of ASCII non-letters is collapsed to a single space.
    """
    starts = lengths_to_offsets([len(text) for text in texts])[:-1]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    keep_mask = (code_points > 127) | _get_letter_mask().take(code_points)
    code_points = np.where(keep_mask, code_points, _SPACE_CODE_POINT)
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    return code_points[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )


@cache
def _get_letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
