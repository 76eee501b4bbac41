"""Test exact deduplication against a reference that groups by the full text without whitespace."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import xxhash64

from labledger.llm import groups
from labledger.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.helpers import collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)


def test_duplicate_groups_match_full_text_grouping(spark, at_scale):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("aé \n\xa0", k=rng.randrange(8)))) for n in range(300)
    ]
    rows += [(300 + n, "hot copy") for n in range(200)] + EDGE_CASE_ROWS
    rows += [(600, LONG_TEXT + " "), (601, LONG_TEXT[:-1] + "x")]
    groups_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        sort_key = -len(text or ""), doc_id is None, doc_id or 0
        groups_by_text[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (sort_key, doc_id)
        )
    expected = Counter(
        (doc_id, min(group)[1], len(group), rank == 0)
        for group in groups_by_text.values()
        for rank, (_, doc_id) in enumerate(sorted(group))
    )

    actual = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, rows)), prefix_length=2
    ).collect()
    assert (
        Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in actual) == expected
    )
    assert_columns_preserved(actual, *groups.DEDUP_COLUMNS)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab"), (3, "a b"), (2, "ab\n"), (2, "ab\n"), (None, " ab"), (4, "Ab")]
    deduplicated = drop_exact_duplicates(documents(spark, rows))
    assert collect_rows(deduplicated) == {
        (2, "ab\n", None, None): 1,
        (4, "Ab", None, None): 1,
    }


def test_handles_empty_input(no_documents):
    assert mark_exact_duplicates(no_documents).collect() == []


def test_key_prefilter_has_few_false_positives_and_no_false_negatives_even_when_saturated(
    spark, monkeypatch
):
    df, key = spark.range(20_000), xxhash64("id")
    candidate_keys = spark.range(1000).select(key.alias("key"))
    candidates, non_candidates = groups.split_by_candidate_keys(df, key, candidate_keys)
    assert candidates.filter("id < 1000").count() == 1000 and candidates.count() < 1400
    assert candidates.count() + non_candidates.count() == 20_000

    monkeypatch.setattr(groups, "_MOST_SIEVE_WORDS", 1)
    assert groups.split_by_candidate_keys(df, key, candidate_keys)[0].count() == 20_000
