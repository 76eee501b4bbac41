"""Test embedding near-deduplication against a brute-force pairwise comparison."""

import math
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from labledger.llm.cap_filters import SphericalCapFilters, l2_normalize_rows
from labledger.llm.embedding_dedup import find_embedding_components
from tests.helpers import collect_rows, table
from tests.llm.corpus import connected_components, min_id, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(rng, unit_vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to ``unit_vectors``."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize_rows(
        noise - (noise * unit_vectors).sum(-1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_neighbor_counts_and_components_match_brute_force(spark, at_scale):
    rng = np.random.default_rng(1)
    seeds = l2_normalize_rows(rng.normal(size=(60, 32)))
    chain = [seeds[0]]
    for _ in range(25):
        chain.append(rotate_vectors(rng, chain[-1], 0.985))
    cluster = rotate_vectors(rng, np.tile(seeds[1], (90, 1)), 0.991)
    near = rotate_vectors(rng, seeds, 0.98001)
    far = rotate_vectors(rng, seeds, 0.97999)
    unit_vectors = np.concatenate(
        [seeds, near, far, chain, cluster, np.tile(cluster[0], (100, 1)), seeds]
    )
    labels = np.arange(len(unit_vectors)) >= len(unit_vectors) - len(seeds)
    ids = [None, *rng.permutation(len(unit_vectors) - 1).tolist()]
    scales = rng.choice([1.0, 1e200, 1e-200], (len(unit_vectors), 1))

    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = connected_components(
        len(unit_vectors), np.argwhere(adjacency).tolist()
    )
    component_ids = [min_id(ids[n] for n in component) for component in components]
    expected = zip(
        ids,
        (adjacency.sum(1) - 1).tolist(),
        component_ids,
        (a == b for a, b in zip(ids, component_ids)),
    )

    rows = list(zip(ids, (unit_vectors * scales).tolist(), labels.astype(int).tolist()))
    vectors = with_conflicting_columns(table(spark, rows, SCHEMA))
    actual = find_embedding_components(vectors, within="label", block_size=16)
    assert collect_rows(actual) == Counter(expected)


def test_invalid_vectors_stay_isolated_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    isolated_rows = [
        (n, vector, 1) for n, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    isolated_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    linked_rows = [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (31, [2.0, 4.1], 1)]
    linked_rows += [(40, [3.0], 1), (41, [0.5], 1), (42, [-1.0], 1)]
    actual = find_embedding_components(
        table(spark, isolated_rows + linked_rows, SCHEMA), within="label"
    )
    assert collect_rows(actual) == Counter(
        [(n, 0, n, True) for n, *_ in isolated_rows]
        + [(30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)]
        + [(40, 1, 40, True), (41, 1, 40, False), (42, 0, 42, True)]
    )


def test_handles_empty_input(spark):
    assert find_embedding_components(table(spark, [], SCHEMA)).collect() == []


def test_list_decoding_finds_exactly_the_filters_above_the_threshold(monkeypatch):
    monkeypatch.setattr("labledger.llm.cap_filters._LONGEST_LIST", 8)
    filters = SphericalCapFilters(
        30, n_directions=300, min_cosine=0.9, miss_rate=0.1, seed=0
    )
    unit_vectors = l2_normalize_rows(np.random.default_rng(2).normal(size=(200, 30)))
    inner_products = [
        [
            reduce(np.add.outer, code_scores[:, row]).ravel()
            for row in range(len(unit_vectors))
        ]
        for code_scores in filters.block_scores(unit_vectors @ filters.rotation)
    ]
    expected = np.argwhere(
        np.concatenate(inner_products, axis=1) >= filters.threshold
    ).tolist()
    assert (
        expected
        and sorted(np.transpose(filters.decode(unit_vectors)).tolist()) == expected
    )


@pytest.mark.parametrize("dimensions", [64, 385])
def test_filters_have_high_recall_at_threshold_and_few_false_positives(dimensions):
    rng = np.random.default_rng(3)
    filters = SphericalCapFilters(dimensions, 10**7, 0.98, 1e-4, seed=0)
    unit_vectors = l2_normalize_rows(rng.normal(size=(2000, dimensions)))

    def collision_rate(other_vectors):
        collisions = set(zip(*filters.decode(unit_vectors))) & set(
            zip(*filters.decode(other_vectors))
        )
        return len({row for row, _ in collisions}) / len(unit_vectors)

    assert collision_rate(rotate_vectors(rng, unit_vectors, 0.98)) >= 0.999
    assert collision_rate(np.roll(unit_vectors, 1, axis=0)) <= 0.002
