"""Toxicity scoring based on fuzzy lexicon matching and the context of each match.

A word matches if it is within a small edit distance of a lexicon term. The surrounding window
classifies the match as either abuse, weighted double when it addresses the reader, or a mention
(quoted or discussed). A logistic regression model converts the two sums into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    get,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    xxhash64,
    zeroifnull,
)

from labledger.llm.batches import apply_text_udf, iter_text_chunks
from labledger.llm.columns import PassthroughColumns
from labledger.llm.examples import sample_labelled_examples, sigmoid
from labledger.llm.lexicon import Lexicon, max_edit_distance
from labledger.operators.sizing import repartition_if_needed
from labledger.storage.scratch import materialize

WINDOW_CHARACTERS = 120

# Symbols inside a word often stand for letters, as in "st*pid".
_WORD_PATTERN = re.compile(r"[^\W_]+(?:[*@$!][^\W_]+)*")
# An opening quotation mark before a match and a closing one after it, on the same line.
_OPEN_QUOTE_PATTERN = re.compile(
    r"""(?:(?<![^\s(:])["'‘](?=\S)|[“„«])(?:[^"”“»'’\n]|\b['’]\b)*\Z"""
)
_CLOSE_QUOTE_PATTERN = re.compile(r"""[^"“”„«»\n]*?(?:["'’](?!\w)|[”“»])""")
# A quoted reply line, or a reported speech, definition or negation cue shortly before a match.
_MENTION_PATTERN = re.compile(
    r"\n *>[^\n]*\Z|\b(?:said|says|wrote|called|calling|quoted?|the word|the term|not an?"
    r"|sagte|schrieb|nannte|das wort|a dit|le mot|traité d|dijo|llamó|la palabra)\b[^.!?\n]{0,24}\Z"
)
# A second-person phrase shortly before a match.
_DIRECT_ADDRESS_PATTERN = re.compile(
    r"\b(?:you|your|du bist|ihr seid|tu es|vous êtes|espèce d|tú eres|usted es)\b[^.!?\n]{0,24}\Z"
)

# Defaults before training: the intercept, then the abuse, mention and length coefficients.
_PRIOR_COEFFICIENTS = (-3.0, 5.0, 0.5, 0.0)
_WEIGHT_PER_EDIT = 0.9
_WORD_CACHE_SIZE = 300_000
_CHARACTERS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon model with ``weights`` keyed by (edit distance, term).

    ``harmless`` is an allowlist of words that only resemble a term. ``trust`` discounts a weight
    when rare spelling variants were mostly false positives. It does not apply to spellings
    obfuscated with digits or symbols.
    """

    weights: Mapping[tuple[int, str], float]
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS
    trust: Mapping[tuple[int, str], float] = field(default_factory=dict)

    @classmethod
    def of_terms(
        cls, terms: Mapping[str, float], harmless: Iterable[str] = ()
    ) -> ToxicityModel:
        """Build a model without labels, from single-word terms weighted between 0 and 1."""
        weights = {
            (edits, term.lower()): weight * _WEIGHT_PER_EDIT**edits
            for term, weight in terms.items()
            for edits in range(max_edit_distance(term.lower()) + 1)
        }
        return cls(weights, frozenset(harmless))

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon({term for _, term in self.weights})

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            np.array(list(map(self.features, texts.to_pylist()))) @ self.coefficients
        )

    def features(self, text: str) -> list[float]:
        lowercase_chunks = list(
            map(str.lower, iter_text_chunks(text, _CHARACTERS_AT_ONCE))
        )
        match_weights, n_words = {}, 0
        for words in map(_WORD_PATTERN.findall, lowercase_chunks):
            match_weights |= {
                word: w
                for word in set(words) - self._passed
                if (w := self._weight(word))
            }
            n_words += len(words)
        text = "".join(["\n", *lowercase_chunks])
        abuse_score = mention_score = 0.0
        for match in _WORD_PATTERN.finditer(text) if match_weights else ():
            if weight := match_weights.get(match[0]):
                left_context = (
                    text,
                    max(0, match.start() - WINDOW_CHARACTERS),
                    match.start(),
                )
                right_context = text, match.end(), match.end() + WINDOW_CHARACTERS
                is_quoted = _OPEN_QUOTE_PATTERN.search(
                    *left_context
                ) and _CLOSE_QUOTE_PATTERN.match(*right_context)
                if is_quoted or _MENTION_PATTERN.search(*left_context):
                    mention_score += weight
                else:
                    abuse_score += (
                        2 * weight
                        if _DIRECT_ADDRESS_PATTERN.search(*left_context)
                        else weight
                    )
        return [
            1.0,
            math.log1p(abuse_score),
            math.log1p(mention_score),
            math.log1p(n_words / 1000),
        ]

    @cached_property
    def _passed(self) -> set[str]:
        """Cache of words known not to match, seeded with the allowlist."""
        return set(self.harmless)

    def _weight(self, word: str) -> float:
        match = self.lexicon.nearest(word)
        weight = self.weights.get(match, 0.0)
        if match in self.trust and not _is_obfuscated(word):
            weight *= self.trust[match]
        if not weight and len(self._passed) < _WORD_CACHE_SIZE and len(word) <= 32:
            self._passed.add(word)
        return weight


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_examples: int = 20_000,
    max_terms: int = 5_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on ``labels``, which gives a binary ``label`` (0 or 1) per ``doc_id``.

    From a seeded sample of at most ``max_examples`` full texts, up to ``max_terms`` words that are
    significantly associated with toxic texts are added to ``known_terms``. The same sample is used
    to calibrate each term's spelling variants and fit the coefficients. Null labels and ids are
    ignored. With no labels, the result is ``ToxicityModel.of_terms`` of the known terms.
    """
    examples = repartition_if_needed(
        sample_labelled_examples(docs, labels, max_examples, seed), growth=4
    )
    vocabulary = materialize(_count_words_by_label(examples), "vocabulary")
    terms = _select_toxic_terms(vocabulary, max_terms) | dict.fromkeys(known_terms, 1.0)
    model = _calibrate_variants(
        ToxicityModel.of_terms(terms), vocabulary, 20 * max_terms
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_model.value.features, texts.to_pylist()),
            pa.list_(pa.float64()),
        )

    broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))
    training_rows = examples.select(
        "draw",
        "label",
        apply_text_udf(docs.sparkSession, extract_features, "array<double>"),
    )
    return replace(
        model, coefficients=_fit_logistic_regression(sorted(training_rows.collect()))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each text is toxic.

    Long texts are not truncated, and null or empty texts have no matches. Identical texts get
    identical scores, an existing ``score`` column is replaced, and empty input returns no rows.
    """
    spark = docs.sparkSession
    passthrough = PassthroughColumns(docs, "text")
    broadcast_model = spark.sparkContext.broadcast(replace(model))
    score = apply_text_udf(
        spark,
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
        "double",
    )
    return passthrough.restored(
        repartition_if_needed(passthrough.rows).withColumn("score", score), "score"
    )


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each word (column ``text``).

    Toxic examples are deduplicated by the word's neighbouring words. Otherwise every rare word in
    one heavily duplicated text would look like a toxic term.
    """
    pattern = _WORD_PATTERN.pattern.replace(r"[^\W_]", r"[\p{L}\p{N}]")
    tokenized = examples.withColumn(
        "words", regexp_extract_all(lower("text"), lit(pattern), 0)
    )
    clean_words = tokenized.filter("label = 0").select(
        explode(array_distinct("words")).alias("text")
    )
    occurrences = tokenized.filter("label = 1").select(
        "draw", "words", posexplode("words")
    )
    context_hash = xxhash64(get("words", col("pos") - 1), get("words", col("pos") + 1))
    contexts = occurrences.groupBy(col("col").alias("text"), "draw").agg(
        F.min(context_hash).alias("own")
    )
    toxic_words = contexts.select("text", "own").distinct()
    labelled_words = toxic_words.selectExpr("text", "true as is_toxic").union(
        clean_words.selectExpr("text", "false")
    )
    counts = count_if("is_toxic").alias("toxic"), count_if(~col("is_toxic")).alias(
        "clean"
    )
    return labelled_words.groupBy("text").agg(*counts)


def _select_toxic_terms(vocabulary: DataFrame, max_terms: int) -> dict[str, float]:
    """Select words significantly associated with toxic texts, correcting for multiple testing."""
    totals = vocabulary.agg(F.sum("toxic"), F.sum("clean"), count_if(col("toxic") > 1))
    n_toxic, n_clean, n_tested = totals.first()
    if not (n_tested and n_clean):
        return {}
    base_rate = n_toxic / (n_toxic + n_clean)
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * log(toxic_rate / base_rate) + zeroifnull(
        clean * log((1 - toxic_rate) / (1 - base_rate))
    )
    weight = (toxic / (toxic + clean + 1) - base_rate) / (1 - base_rate)
    significant_terms = vocabulary.filter(
        (weight >= 0.5) & (log_likelihood_ratio > math.log(n_tested))
    )
    return dict(
        significant_terms.orderBy(log_likelihood_ratio.desc(), "text")
        .select("text", weight)
        .take(max_terms)
    )


def _calibrate_variants(
    model: ToxicityModel, vocabulary: DataFrame, max_variants: int
) -> ToxicityModel:
    """Allowlist fuzzy matches found mostly in clean texts, and estimate ``trust`` for unseen ones.

    Variants that recur in clean texts are real words, so they are no evidence about unseen ones.
    An obfuscated spelling is allowlisted only if it recurs, as one clean text may just quote it.
    """
    terms = {term for _, term in model.weights}
    broadcast_model = vocabulary.sparkSession.sparkContext.broadcast(replace(model))
    is_match = apply_text_udf(
        vocabulary.sparkSession, partial(_match_lexicon, broadcast_model), "boolean"
    )
    matches = (
        vocabulary.withColumn("is_match", is_match).filter("is_match").drop("is_match")
    )
    harmless = set()
    toxic_counts = Counter()
    clean_counts = Counter()
    for word, n_toxic, n_clean in matches.orderBy(desc("clean"), "text").take(
        max_variants
    ):
        if word in terms:
            continue
        if n_clean > max(n_toxic, 1):
            harmless.add(word)
        elif not _is_obfuscated(word):
            if n_clean > n_toxic:
                harmless.add(word)
            toxic_counts[model.lexicon.nearest(word)] += n_toxic
            clean_counts[model.lexicon.nearest(word)] += n_clean
    trust = {
        match: (toxic_counts[match] + 1) / (toxic_counts[match] + n_clean + 1)
        for match, n_clean in clean_counts.items()
        if _is_mostly_clean(toxic_counts[match], n_clean)
    }
    return replace(model, harmless=frozenset(harmless), trust=trust)


def _is_mostly_clean(n_toxic: int, n_clean: int) -> bool:
    """Check if clean uses exceed an even split by over two standard deviations (five at least)."""
    return n_clean - n_toxic > 2 * math.sqrt(n_clean + n_toxic)


def _is_obfuscated(word: str) -> bool:
    """Check if a word has digits or symbols mixed in. Plain numbers are not obfuscated."""
    return not (word.isalpha() or word.isnumeric())


def _match_lexicon(model: Broadcast[ToxicityModel], words: pa.Array) -> pa.Array:
    return pa.array(
        [bool(model.value.lexicon.nearest(word)) for word in words.to_pylist()]
    )


def _fit_logistic_regression(
    rows: list[tuple[int, int, list[float]]],
) -> tuple[float, ...]:
    """Fit a logistic regression with a unit normal prior centred on the default coefficients."""
    prior = np.array(_PRIOR_COEFFICIENTS)
    labels = np.array([label for _, label, _ in rows])
    features = np.array([values for _, _, values in rows]).reshape(-1, len(prior))
    coefficients = prior.copy()
    for _ in range(50):
        probabilities = sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + coefficients - prior
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())
