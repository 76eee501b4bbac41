"""Test that sequence packing is lossless and that first-fit decreasing matches a linear search."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labledger.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    first_fit_decreasing,
    pack_documents,
    pack_pieces,
)
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [(n, generate_text(rng, rng.randrange(200))) for n in range(600)]


@given(st.lists(st.integers(1, 20), max_size=60))
@settings(deadline=None)
def test_first_fit_decreasing_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            n for n, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, int), 20))))
        == expected
    )


def test_token_ids_round_trip_through_packed_sequences(spark, encode, rows):
    rows = rows + EDGE_CASE_ROWS
    packed = pack_documents(
        with_conflicting_columns(documents(spark, rows)), capacity=256
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 256, 9).collect()
    }
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed.collect(), key=lambda piece: piece.offset):
        stored_ids = decode_token_ids(sequences[piece.sequence_id])[piece.offset :][
            : piece.length
        ]
        assert (
            stored_ids == decode_token_ids(piece)
            and piece.offset == sequence_lengths[piece.sequence_id]
        )
        sequence_lengths[piece.sequence_id] += piece.length
        actual[piece.doc_id, piece.start, piece.doc_tokens, *stored_ids] += 1

    encoded = [(doc_id, [*encode(text).ids, 0]) for doc_id, text, *_ in rows]
    assert actual == Counter(
        (doc_id, start, len(ids), *ids[start : start + 256])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 256)
    )
    for sequence_id, n_tokens in sequence_lengths.items():
        padding = [] if n_tokens.bit_count() == 1 else [9] * (256 - n_tokens)
        assert (
            n_tokens <= 256
            and decode_token_ids(sequences[sequence_id])[n_tokens:] == padding
        )


def test_grouped_packing_is_efficient_and_independent_of_partitioning(spark, rows):
    def collect_placements(docs, seed):
        packed = pack_pieces(
            split_into_pieces(docs, 256), 256, group_size=300, seed=seed
        )
        return collect_rows(packed, "doc_id", "length", "sequence_id", "offset")

    docs = documents(spark, rows)
    placements = collect_placements(docs, seed=1)
    assert (
        placements
        == collect_placements(docs.coalesce(1), seed=1)
        != collect_placements(docs, seed=2)
    )
    assert sum(row[1] for row in placements) > 0.96 * 256 * len(
        {row[2] for row in placements}
    )


def test_duplicate_rows_are_spread_across_groups(spark):
    pieces = split_into_pieces(documents(spark, [(None, "same")] * 3000))
    assert max(collect_rows(pieces, "ticket").values()) <= 8


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="longer than the capacity"):
        first_fit_decreasing(np.array([3, 9]), 8)


def test_handles_empty_input(no_documents):
    assert assemble_sequences(pack_documents(no_documents)).collect() == []
