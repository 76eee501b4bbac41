"""Test SimHash near-deduplication against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import greatest, lit

from labledger.llm.groups import build_pair_tiles
from labledger.llm.simhash import (
    Pivots,
    drop_near_duplicates,
    fingerprint,
    find_simhash_components,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    connected_components,
    documents,
    generate_text,
    min_id,
    with_conflicting_columns,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


@pytest.fixture(scope="module")
def corpus():
    """Build a chain of one-word edits, a cluster of variants of one text, and unrelated texts."""
    rng, texts = random.Random(1), []
    edited_words = generate_text(rng, 500).split()
    base_text = generate_text(rng, 600)
    for n in range(80):
        edited_words[rng.randrange(len(edited_words))] = f"edit{n}"
        texts += [
            " ".join(edited_words),
            f"{base_text} {generate_text(rng, 6)}",
            generate_text(rng, n),
        ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert {(fingerprints[a] ^ fingerprints[b]).bit_count() for a, b in edges} == set(
        range(5)
    )
    return rows, fingerprints, connected_components(len(rows), edges)


def test_components_match_brute_force(spark, at_scale, corpus):
    rows, fingerprints, components = corpus
    expected = Counter(
        (row[0], simhash, min_id(rows[n][0] for n in component))
        for row, simhash, component in zip(rows, fingerprints, components)
    )
    actual = find_simhash_components(
        with_conflicting_columns(documents(spark, rows)), block_size=4
    ).collect()
    assert (
        Counter(
            (doc_id, simhash % 2**64, component_id)
            for doc_id, simhash, component_id in actual
        )
        == expected
    )


def test_keeps_one_row_per_component(spark, corpus):
    rows, _, components = corpus
    distinct_components = set(map(frozenset, components))
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = Counter(
        min_id(rows[n][0] for n in component) for component in distinct_components
    )
    assert Counter(row.doc_id for row in deduplicated) == expected
    assert_columns_preserved(deduplicated)


def test_handles_empty_input(no_documents):
    assert find_simhash_components(no_documents).collect() == []


@pytest.mark.parametrize(
    "text", ["", "A", "a B c", "É é\xa0x\x1cy\vZ w w", "a b c d a b c d a"]
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 4) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("n_fingerprints", [1, 10**9, 10**12])
def test_pivots_have_full_recall_and_few_false_positives_at_any_scale(n_fingerprints):
    pivots = Pivots.for_size(n_fingerprints, 4)
    rng = np.random.default_rng(2)
    n = 5000
    fingerprints = rng.integers(-(2**63), 2**63, n)
    neighbors = fingerprints ^ np.bitwise_or.reduce(
        np.int64(1) << rng.integers(64, size=(4, n))
    )
    assert (pivots.cells(fingerprints) == pivots.cells(neighbors)).any(0).all()
    assert (
        len(np.unique(pivots.cells(fingerprints)))
        > 0.98 * pivots.cells(fingerprints).size
    )

    distances = pivots.distances(np.concatenate([fingerprints, neighbors]))
    indices = np.arange(n)
    assert len(pivots.survivors(distances, indices, indices + n)[0]) == n
    assert len(pivots.survivors(distances, indices, np.roll(indices, 1))[0]) < n / 500


def test_tiles_cover_each_pair_in_a_skewed_cell_exactly_once(spark):
    members = (
        spark.range(103).select(greatest("id", lit(99)), "id").toDF("cell", "node")
    )
    pair_counts = Counter()
    for _, left, right in build_pair_tiles(members, block_size=10).collect():
        assert len(left) + len(right) < 45
        tile_pairs = (
            [(a, b) for a in left for b in right] if right else combinations(left, 2)
        )
        pair_counts.update(tuple(sorted(pair)) for pair in tile_pairs)
    assert pair_counts == Counter(combinations(range(100), 2))


@given(st.text("aBÉ \t\n\v\x1f\xa0", max_size=60), st.integers(1, 12))
@settings(deadline=None, max_examples=500)
def test_fingerprint_is_independent_of_chunk_size(text, chunk_size):
    with patch("labledger.llm.simhash._BYTES_AT_ONCE", chunk_size):
        assert fingerprint(text.encode(), 4) % 2**64 == reference_simhash(text)
