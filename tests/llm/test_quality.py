"""Test the quality classifier on held-out data and against numerical gradients."""

import random

import numpy as np
import pyarrow as pa
import pytest

from labledger.llm.examples import sample_labelled_examples
from labledger.llm.quality import (
    CHUNK_BYTES,
    ByteCNN,
    TrainingConfig,
    fit_quality_model,
    score_quality,
)
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_labels,
    generate_text,
    with_conflicting_columns,
)


def make_quality_rows(seed, n_rows):
    """Generate rows of clean text (label 1) and deliberately corrupted text (label 0)."""
    rng, rows = random.Random(seed), []
    for n in range(n_rows):
        text = generate_text(rng, rng.randint(30, 200))
        all_caps = text.upper().replace(" ", "!! ")
        pipe_delimited = text.replace(" ", " | ")
        repetitive = " ".join(word for word in text.split()[:8] for _ in range(25))
        rows.append(
            (n, text, 1)
            if n % 3
            else (n, rng.choice([all_caps, pipe_delimited, repetitive]), 0)
        )
    return rows


@pytest.fixture(scope="module")
def network(spark):
    rows = make_quality_rows(1, 300)
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows] + EDGE_CASE_ROWS)
    )
    labels = [(n, label) for n, _, label in rows] + [
        (901, 0),
        (904, None),
        (None, 1),
        (999, 1),
    ]
    return fit_quality_model(
        docs, make_labels(spark, labels), TrainingConfig(steps=200)
    )


def test_classifies_held_out_texts_accurately(network):
    _, texts, labels = zip(*make_quality_rows(2, 300))
    assert np.mean((network.probabilities(pa.array(texts)) >= 0.5) == labels) >= 0.98


def test_score_uses_full_text_and_is_independent_of_batch(network):
    text = generate_text(random.Random(3), 300)
    corrupted_texts = [f"{text[:i]}!! |{text[i + 4 :]}" for i in range(len(text) - 3)]
    scores = network.probabilities(pa.array([*corrupted_texts, text]))
    assert scores[-1] not in scores[:-1]
    assert scores[-1] == pytest.approx(
        network.probabilities(pa.array([text]))[0], abs=1e-12
    )
    assert network.probabilities(pa.array([text + "BUY!! NOW!! " * 100_000]))[0] < 0.5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    shapes = (weights.shape for weights in ByteCNN.untrained(3, 2, rng).weights)
    network = ByteCNN(*(rng.normal(0, 0.3, shape) for shape in shapes))
    batch = rng.integers(5, size=(CHUNK_BYTES, 6)), np.array([0, 1, 1])
    loss, gradients = network.loss_and_gradients(*batch)
    for weights, gradient in zip(network.weights, gradients):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        weights += perturbation
        loss_delta = network.loss_and_gradients(*batch)[0] - loss
        weights -= perturbation
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_handles_edge_case_rows_and_conflicting_columns(spark, network):
    actual = score_quality(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), network
    ).collect()
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in actual
    )
    assert len({round(row.score, 9) for row in actual if not row.text}) == 1
    assert_columns_preserved(actual, "score")


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, no_documents):
    docs = documents(spark, [(1, "a"), (2, "b")])
    single_class_model = fit_quality_model(docs, make_labels(spark, [(1, 1), (2, 1)]))
    assert single_class_model.probabilities(pa.array(["", "text"])) == pytest.approx(
        [0.75, 0.75]
    )
    untrained_model = fit_quality_model(no_documents, make_labels(spark, []))
    assert collect_rows(score_quality(docs, untrained_model), "score") == {(0.5,): 2}
    assert score_quality(no_documents, untrained_model).collect() == []


def test_sample_is_bounded_and_deterministic_with_duplicate_ids(spark):
    docs = documents(spark, [(n % 50, f"text {n}") for n in range(500)])
    labels = make_labels(spark, [(n % 50, n // 50) for n in range(100)])
    first, second = (
        collect_rows(sample_labelled_examples(df, labels, 7, 0))
        for df in (docs, docs.coalesce(1))
    )
    assert (
        first == second
        and first.total() == 7
        and {label for _, label, _ in first} == {1}
    )
