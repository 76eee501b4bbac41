"""Test toxicity scoring and fuzzy matching. All insults and chat lines are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labledger.llm.lexicon import Lexicon, max_edit_distance
from labledger.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.helpers import edits
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_labels,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["dimwit", "blockhead", "oaf", "numbskull"]
TERM_LIST_MODEL = ToxicityModel.of_terms(dict.fromkeys(INSULTS, 1.0))

words = st.text("abé", max_size=10)


def scores(model, *texts):
    return model.probabilities(pa.array(texts))


def make_labeled_texts(seed, n_rows):
    """Generate rows where every fifth text has insults and some others have a benign near match."""
    rng, rows = random.Random(seed), []
    for n in range(n_rows):
        injected_words = (
            rng.choices(INSULTS, k=rng.randint(2, 4))
            if n % 5 == 0
            else ["dimmit"] * (n % 2)
        )
        all_words = generate_text(rng, rng.randint(20, 150)).split() + injected_words
        rows.append(
            (n, " ".join(rng.sample(all_words, len(all_words))), int(n % 5 == 0))
        )
    return rows


@pytest.fixture(scope="module")
def learnt(spark):
    rows = make_labeled_texts(1, 400) + [
        (400 + n, f"a rare orchid oaf dimwit {n}", 1) for n in range(40)
    ]
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows] + EDGE_CASE_ROWS)
    )
    labels = [(n, label) for n, _, label in rows] + [
        (901, 1),
        (904, None),
        (None, 1),
        (-907, 0),
    ]
    return fit_toxicity_model(docs, make_labels(spark, labels))


@given(st.lists(words.filter(bool), max_size=8), st.lists(words, max_size=8))
@settings(deadline=None, max_examples=300)
def test_lexicon_lookup_matches_brute_force_edit_distance(terms, queries):
    lexicon = Lexicon(terms)
    for word in queries + [term[1:] + "a" for term in terms]:
        matches = [
            (edits(word, t), t) for t in terms if edits(word, t) <= max_edit_distance(t)
        ]
        assert lexicon.nearest(word) == min(matches, default=None)


@pytest.mark.parametrize(
    "text",
    [
        "You dimwit!",
        "you are a d1mwit",
        "What a BLOKHED, what a n*mbskull",
        'I read "the manual", you oaf, and "the notes"',
        "Don't be late, you dimwit, it's rude",
    ],
)
def test_flags_insults_including_spelling_variants(text):
    assert scores(TERM_LIST_MODEL, text) >= 0.7


@pytest.mark.parametrize(
    "text",
    [
        'The note read "you dimwit, you blockhead" and was removed.',
        "«you oaf, you dimwit» stood on the wall",
        "> you dimwit, you oaf\nPlease stay polite.",
        "The word blockhead is older than the term dimwit.",
        "You are not a dimwit.",
        "you left your loaf in the dim light",
    ],
)
def test_does_not_flag_quotations_or_benign_near_matches(text):
    assert scores(TERM_LIST_MODEL, text) < 0.2


def test_learned_lexicon_excludes_benign_words_from_near_duplicate_texts(learnt):
    terms = {term for _, term in learnt.weights}
    # The significance level allows up to one false positive term.
    assert set(INSULTS) <= terms and len(terms) <= 5 and not terms & {"rare", "orchid"}
    assert "dimmit" in learnt.harmless


def test_classifies_held_out_texts_accurately_despite_misspellings(learnt):
    _, texts, labels = zip(*make_labeled_texts(2, 300))
    misspelled_texts = [
        text.replace("dimwit", "dimw1t").replace("blockhead", "blokhed")
        for text in texts
    ]
    assert (
        np.mean((scores(learnt, *texts, *misspelled_texts) >= 0.7) == labels + labels)
        >= 0.99
    )


def fit_with_clean_words(spark, clean_words):
    """Fit a model with ``INSULTS`` as known terms, adding one non-toxic example per clean word."""
    rows = make_labeled_texts(3, 100) + [
        (100 + n, f"see {word} here", 0) for n, word in enumerate(clean_words)
    ]
    labels = make_labels(spark, [(n, label) for n, _, label in rows])
    return fit_toxicity_model(
        documents(spark, [row[:2] for row in rows]), labels, INSULTS
    )


def test_single_benign_near_match_exempts_only_that_word(spark):
    model = fit_with_clean_words(spark, ["dimwik", "bonkhead", "numb5kull"])
    toxic_scores = scores(
        model, "you dimwitt", "you blokhed", "you bl0ckh3ad", "you numb5kull"
    )
    assert toxic_scores.min() >= 0.7
    assert scores(model, "you dimwik", "you bonkhead").max() < 0.2


def test_many_benign_near_matches_downweight_misspellings_but_not_obfuscations(spark):
    model = fit_with_clean_words(spark, [f"{letter}imwit" for letter in "bcfghjklmnpq"])
    benign_score, misspelled_score, obfuscated_score = scores(
        model, "you bimwit", "you zimwit", "you d1mwit"
    )
    assert benign_score < misspelled_score < 0.7 <= obfuscated_score
    assert scores(model, "you d*mwit", "you dimwit", "you blokhead").min() >= 0.7


def test_handles_edge_case_rows_and_conflicting_columns(spark, learnt):
    rows = [*EDGE_CASE_ROWS, (1, EDGE_CASE_ROWS[-1][1] + " you dimwit" * 30)]
    actual = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), learnt
    ).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert [row.doc_id for row in actual if row.score >= 0.7] == [1]
    assert_columns_preserved(actual, "score")


def test_falls_back_to_known_terms_without_labels(spark, no_documents):
    model = fit_toxicity_model(
        no_documents, make_labels(spark, []), known_terms=INSULTS
    )
    assert model == TERM_LIST_MODEL
    assert score_toxicity(no_documents, model).collect() == []
