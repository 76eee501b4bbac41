"""Test stupid backoff scores against a recursive reference implementation with unhashed counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labledger.llm import packed
from labledger.llm.backoff import (
    PartitionConfig,
    count_ngrams,
    score_leave_one_out,
    score_documents,
)
from labledger.llm.batches import lengths_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

MULTI_SHARD_LAYOUT = PartitionConfig(block_bytes=2000, words_per_shard=20_000)


def tokenize_row(row):
    return tuple((row[1] or "").lower().encode().split())


def ngrams(words, order):
    """Count all n-grams up to ``order``. The empty n-gram is counted once per word."""
    spans = ((i, i + n) for i in range(len(words)) for n in range(order + 1))
    return Counter(words[start:end] for start, end in spans if end <= len(words))


def reference_scores(row, get_count, order):
    def score(ngram):
        if not ngram:
            return 1 / max(get_count(ngram), 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * score(ngram[1:])
        )

    words = tokenize_row(row)
    doc_ngrams = [words[max(0, end - order) : end] for end in range(1, len(words) + 1)]
    n_unknown = sum(not get_count((word,)) for word in words)
    return (
        row[0],
        len(words),
        n_unknown,
        math.fsum(math.log10(score(ngram)) for ngram in doc_ngrams),
    )


def assert_same_scores(actual, expected):
    def sort_key(row):
        return str(row[:3]), row[3]

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert row[:3] == expected_row[:3] and row[3] == pytest.approx(
            expected_row[3], rel=1e-9
        )
        perplexity = 10 ** (-row.log10_score / row.n_words) if row.n_words else None
        assert row.perplexity == pytest.approx(perplexity)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randrange(120)).replace("sh", "SH", n % 2)
        for n in range(150)
    ]
    return [
        *enumerate(texts + texts[:10] + ["the the the the the the"] * 50),
        *EDGE_CASE_ROWS,
    ]


def test_leave_one_out_scores_match_reference(spark, at_scale, rows):
    per_doc_counts = [ngrams(tokenize_row(row), 3) for row in rows]
    corpus_counts = Counter()
    for doc_counts in per_doc_counts:
        corpus_counts.update(doc_counts)
    expected = [
        reference_scores(
            row,
            lambda ngram, doc_counts=doc_counts: corpus_counts[ngram]
            - doc_counts[ngram],
            3,
        )
        for row, doc_counts in zip(rows, per_doc_counts)
    ]
    actual = score_leave_one_out(
        with_conflicting_columns(documents(spark, rows)), layout=MULTI_SHARD_LAYOUT
    )
    assert_same_scores(actual.collect(), expected)


def test_scores_new_documents_with_precomputed_counts(spark, rows):
    train_rows, new_rows = rows[:100], rows[90:-1]
    corpus_counts = sum((ngrams(tokenize_row(row), 2) for row in train_rows), Counter())
    counts = count_ngrams(
        documents(spark, train_rows),
        order=2,
        layout=PartitionConfig(words_per_shard=100),
    )
    actual = score_documents(documents(spark, new_rows), counts).collect()
    assert_same_scores(
        actual,
        [reference_scores(row, corpus_counts.__getitem__, 2) for row in new_rows],
    )


def test_handles_empty_input_and_null_text(spark, no_documents):
    assert score_leave_one_out(no_documents, order=1).collect() == []
    null_text_scores = score_leave_one_out(documents(spark, [(1, None)]), order=2)
    assert null_text_scores.collect() == [(1, 0, 0, 0.0, None)]


@given(st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=5), max_size=5))
@settings(deadline=None)
def test_packed_lists_round_trip(lists):
    flat_values = np.array([value for values in lists for value in values], np.int64)
    offsets = lengths_to_offsets([len(values) for values in lists])
    varints = packed.encode_varints(flat_values, offsets)
    keys = packed.pack_keys(flat_values, offsets)
    assert packed.decode_varints(varints).tolist() == flat_values.tolist()
    assert (
        packed.unpack_keys(keys).tolist() == (flat_values % 2**packed.KEY_BITS).tolist()
    )
    assert [
        packed.decode_varints(varints[n : n + 1]).tolist() for n in range(len(lists))
    ] == lists
