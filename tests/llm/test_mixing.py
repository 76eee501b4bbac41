"""Test source mixing against hand-computed token budgets."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from labledger.llm.mixing import WILDCARD, DomainWeights, MixtureConfig, mix_sources
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

RECIPE = MixtureConfig(
    {
        "web": DomainWeights(
            3, {"en": 2, "de": 1}, {"a": 1, "b": 1, "c": 2, "muted": 0}
        ),
        "books": DomainWeights(1, {WILDCARD: 1}, {WILDCARD: 1}),
    },
    total_tokens=400,
    max_epochs=2,
)
CATCH_ALL_RECIPE = MixtureConfig(
    {"all": DomainWeights(1, {WILDCARD: 1}, {WILDCARD: 1})}
)


def count_mixed_tokens(spark, doc_counts, config):
    """Mix ``doc_counts`` one-token documents and return the token count per (lang, source) leaf."""
    leaves = [
        leaf for leaf, n_documents in doc_counts.items() for _ in range(n_documents)
    ]
    mixed = mix_sources(
        documents(spark, [(n, "", *leaf) for n, leaf in enumerate(leaves)]), config
    )
    rows = mixed.collect()
    assert len({(row.doc_id, row.epoch) for row in rows if row.epoch < 2}) == len(rows)
    return Counter((row.lang, row.source) for row in rows)


def test_shortfall_is_reallocated_to_siblings_only(spark, at_scale):
    doc_counts = {("en", "a"): 10, ("en", "b"): 500, ("en", "c"): 70, ("de", "a"): 500}
    doc_counts |= {("fr", "z"): 500, ("en", "muted"): 50, ("fr", "a"): 50}
    # The English web budget is 200 tokens. Source "a" supplies 20 over two epochs; the other 180 are split 1:2.
    assert count_mixed_tokens(spark, doc_counts, RECIPE) == {
        ("en", "a"): 20,
        ("en", "b"): 60,
        ("en", "c"): 120,
        ("de", "a"): 100,
        ("fr", "z"): 100,
    }


def test_shortfall_propagates_upward_when_siblings_are_exhausted(spark):
    doc_counts = {("en", "a"): 10, ("en", "b"): 15, ("de", "a"): 90, (None, None): 500}
    # English supplies 50 of its 200 tokens. German covers 80 before it is exhausted; books cover the last 70.
    assert count_mixed_tokens(spark, doc_counts, RECIPE) == {
        ("en", "a"): 20,
        ("en", "b"): 30,
        ("de", "a"): 180,
        (None, None): 170,
    }


def test_leaf_sample_is_shortest_seeded_prefix_that_meets_budget(spark):
    rng = random.Random(1)
    docs = documents(spark, [(n, "w " * rng.randrange(19)) for n in range(400)])

    def sample_documents(docs, **overrides):
        mixed = mix_sources(docs, replace(CATCH_ALL_RECIPE, **overrides))
        return set(collect_rows(mixed, "doc_id", "n_tokens"))

    small_sample = sample_documents(docs, total_tokens=1000)
    assert 1000 <= sum(n_tokens for _, n_tokens in small_sample) < 1019
    assert small_sample < sample_documents(docs.coalesce(1), total_tokens=2000)
    assert not small_sample <= sample_documents(docs, total_tokens=2000, seed=1)


def test_includes_all_edge_case_rows_when_budget_exceeds_corpus(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).selectExpr(
        "*", "length(text) AS size"
    )
    config = replace(CATCH_ALL_RECIPE, total_tokens=10**15, max_epochs=2)
    actual = mix_sources(docs, config, tokens="size").collect()
    assert Counter((row.doc_id, row.n_tokens, row.epoch) for row in actual) == Counter(
        (doc_id, len(text or "-"), epoch)
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for epoch in (0, 1)
    )
    assert_columns_preserved(actual, "domain", "epoch", "n_tokens")


def test_handles_empty_input(no_documents):
    assert mix_sources(no_documents, RECIPE).collect() == []


def test_rejects_invalid_mixture_configs():
    domain = DomainWeights(1, {"en": 1}, {"a": 1})
    with pytest.raises(ValueError, match="one domain"):
        MixtureConfig({"x": domain, "y": domain})
    with pytest.raises(ValueError, match="not negative"):
        MixtureConfig({"x": replace(domain, weight=-1)})
