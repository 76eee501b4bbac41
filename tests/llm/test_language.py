"""Test language identification on held-out data and against a reference naive Bayes model."""

import math
import random
import re
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labledger.llm.language import (
    CharNgramHasher,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_labelled_rows(seed, n_rows, n_words):
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [6, 2, 1], k=n_rows)
    return [
        (n, generate_text(rng, n_words, lang), lang) for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(
            documents(spark, make_labelled_rows(1, 200, 40) + EDGE_CASE_ROWS[:-1])
        )
    )


def test_identifies_language_of_held_out_texts(spark, model):
    actual = identify_languages(
        documents(spark, make_labelled_rows(2, 200, 6)), model
    ).collect()
    assert all(row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in actual)


def test_prediction_uses_full_text(model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 50_000, 'en')} {generate_text(rng, 150_000, 'de')}"
    assert model.predict(pa.array([text]))[0]["lang_pred"].as_py() == "de"


@given(
    st.lists(st.text("aBΣİ中 1.\n"), max_size=4), st.integers(1, 9), st.integers(1, 5)
)
@settings(deadline=None, max_examples=300)
def test_ngram_counts_are_independent_of_chunk_size(
    texts, chunk_size, max_ngram_length
):
    hasher = CharNgramHasher(max_ngram_length)

    def count_buckets():
        return Counter(
            (row, bucket)
            for rows, offsets, buckets in hasher.counts(texts)
            for row, start, end in zip(rows, offsets, offsets[1:])
            for bucket in buckets[start:end]
            if bucket != hasher.n_buckets
        )

    expected = count_buckets()
    with patch("labledger.llm.language._CHARACTERS_AT_ONCE", chunk_size):
        assert count_buckets() == expected


def test_posteriors_match_unhashed_naive_bayes(spark):
    def extract_ngrams(text):
        text = re.sub("[^a-zé]+", " ", f" {text.lower()} ")
        return [text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)]

    rows = [(1, "Abba, cab", "x"), (2, "bébé", "y"), (3, "a 12 b", "y")]
    counts = {
        "x": Counter(extract_ngrams("Abba, cab")),
        "y": Counter(extract_ngrams("bébé") + extract_ngrams("a 12 b")),
    }
    vocabulary = {*counts["x"], *counts["y"]}
    texts = ["ab", "b é!", "zzz a", "a"]

    def joint_score(lang, text):
        total = counts[lang].total() + 0.1 * len(vocabulary)
        likelihoods = [
            (counts[lang][ngram] + 0.1) / total
            for ngram in extract_ngrams(text)
            if ngram in vocabulary
        ]
        return math.prod(likelihoods) ** (1 / 3) * {"x": 1, "y": 2}[lang]

    model = fit_language_model(
        documents(spark, rows), CharNgramHasher(longest=3, bits=20)
    )
    for text, prediction in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        joint_scores = {lang: joint_score(lang, text) for lang in counts}
        assert prediction["lang_pred"] == max(joint_scores, key=joint_scores.get)
        assert prediction["score"] == pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), 1e-5
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    actual = identify_languages(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    undetermined = Counter(
        (row.doc_id, row.score) for row in actual if row.lang_pred == "und"
    )
    assert undetermined == Counter((doc_id, 0) for doc_id in (901, 902, 903, 906, None))
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert_columns_preserved(actual, "lang_pred", "score")


def test_filter_relabels_rows_and_drops_undetermined(spark, model):
    docs = documents(
        spark, [(1, "einkeit schung", "en"), (2, "1234", "en"), (3, None, "de")]
    )
    assert collect_rows(filter_by_language_score(docs, model), "doc_id", "lang") == {
        (1, "de"): 1
    }


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    docs = documents(spark, [(1, "same", "y"), (2, "same", "x")])
    model = fit_language_model(docs)
    assert collect_rows(identify_languages(docs, model), "lang_pred", "score") == {
        ("x", 0.5): 2
    }
    assert filter_by_language_score(docs, model).collect() == []


def test_untrained_model_rejects_only_texts_without_letters(spark, no_documents):
    model = fit_language_model(no_documents)
    docs = documents(spark, [(1, "word"), (2, "12")])
    assert collect_rows(identify_languages(docs, model), "lang_pred", "score") == {
        ("und", 0): 2
    }
    assert collect_rows(filter_by_language_score(docs, model), "doc_id") == {(1,): 1}
    assert identify_languages(no_documents, model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            documents(spark, make_labelled_rows(4, 50, 2)), max_languages=2
        )
