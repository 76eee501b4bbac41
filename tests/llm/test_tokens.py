"""Test encoding and token attribution against the reference tokenizer's ids and offsets."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labledger.llm.token_counts import (
    LINE_PATTERN,
    ALLOCATION_RULES,
    count_by_fields,
    count_by_pattern,
    count_by_spans,
)
from labledger.llm.tokens import ByteLevelEncoder, load_encoder
from tests.helpers import collect_rows, table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x1f",
    "\x85",
    "'s",
    "'",
    "the",
    "ing",
    "à",
    "é",
]
TEXT_FRAGMENTS += ["12", "!!", "Ж", "中", "🧪", "<|endoftext|>", "\0"]
SPAN_SCHEMA = (
    "doc_id long, text string, parts array<struct<name string, start int, end int>>"
)

text_strategy = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return load_encoder((tokenizer_dir / "byte_bpe_50k.json").read_text())


def reference_token_counts(doc_id, offsets, sections, rule):
    """Return the expected rows for one document by checking every token against every section."""
    n_tokens, n_crossing = Counter(), Counter()
    for start, end in offsets:
        overlaps = [
            min(end, section_end) - max(start, section_start)
            for _, section_start, section_end in sections
        ]
        overlapping_sections = [n for n, overlap in enumerate(overlaps) if overlap > 0]
        sort_keys = {
            "first": lambda n: n,
            "last": lambda n: -n,
            "majority": lambda n: -overlaps[n],
        }
        assigned_section = min(overlapping_sections, key=sort_keys[rule], default=None)
        n_tokens[assigned_section] += 1
        n_crossing[assigned_section] += (
            assigned_section is not None and overlaps[assigned_section] < end - start
        )
    section_rows = [(n, *section) for n, section in enumerate(sections)]
    section_rows += [(None,) * 4] if n_tokens[None] or not sections else []
    return [
        (doc_id, *row, n_tokens[row[0]], n_crossing[row[0]], len(offsets))
        for row in section_rows
    ]


@given(batch=st.lists(text_strategy, min_size=1, max_size=4))
@settings(deadline=None, max_examples=500)
def test_byte_level_encoder_matches_reference_ids_and_offsets(encoder, encode, batch):
    assert isinstance(encoder, ByteLevelEncoder)
    (ids, row_offsets), (starts, ends, _) = encoder.ids(pa.array(batch)), encoder.spans(
        pa.array(batch)
    )
    for n, text in enumerate(batch):
        token_slice = slice(*row_offsets[n : n + 2])
        text_start = len("".join(batch[:n]))
        assert ids[token_slice].tolist() == encode(text).ids
        assert (
            list(zip(starts[token_slice] - text_start, ends[token_slice] - text_start))
            == encode(text).offsets
        )


def test_encoder_matches_reference_on_common_characters_and_very_long_words(
    encoder, encode
):
    characters = " ".join(f"a{c}b {c}{c}1 {c}'t" for c in map(chr, range(0x600)))
    for text in (characters, " " * 1_100_000 + "x", "ab" * 50_000):
        assert encoder.ids(pa.array([text]))[0].tolist() == encode(text).ids


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_allocates_tokens_to_non_contiguous_spans_by_rule(spark, encode, rule):
    rng, rows, expected = random.Random(1), [], []
    for n in range(200):
        text = "".join(
            rng.choices([*TEXT_FRAGMENTS, " information"], k=rng.randrange(30))
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=rng.randrange(12)))
        sections = [
            (f"s{start}", start, end)
            for start, end in zip(boundaries, boundaries[1:])
            if rng.random() < 0.8
        ]
        rows.append((n, text, sections))
        expected += reference_token_counts(n, encode(text).offsets, sections, rule)
    actual = count_by_spans(table(spark, rows, SPAN_SCHEMA), "parts", rule)
    assert collect_rows(actual) == Counter(expected)


def test_counts_tokens_per_line_for_edge_case_rows(spark, encode):
    rows = [(1, "one\n\n\n  two\n"), *EDGE_CASE_ROWS]
    expected = []
    for doc_id, text, *_ in rows:
        lines = [(None, *line.span()) for line in re.finditer(LINE_PATTERN, text or "")]
        expected += reference_token_counts(
            doc_id, encode(text).offsets, lines, "majority"
        )
    assert collect_rows(
        count_by_pattern(with_conflicting_columns(documents(spark, rows)))
    ) == Counter(expected)


def test_invalid_spans_are_clipped_or_ignored(spark):
    spans = [("late", 2, 99), None, ("open", None, 3), ("early", -5, 3)]
    docs = table(spark, [(1, "one two", spans), (2, "one", None)], SPAN_SCHEMA)
    assert set(
        collect_rows(count_by_spans(docs, "parts"), "name", "start", "end", "n_tokens")
    ) == {
        ("early", 0, 3, 1),
        ("late", 3, 7, 1),
        (None, None, None, 1),
    }


def test_allocates_tokens_of_concatenated_text_to_fields(spark):
    schema = "doc_id int, a string, b string, c string"
    records = table(spark, [(1, "infor", None, "mation age")], schema)
    actual = count_by_fields(records, ["a", "b", "c"], separator="")
    assert set(collect_rows(actual, "name", "n_tokens", "n_crossing")) == {
        ("a", 0, 0),
        ("c", 2, 1),
    }


def test_supports_custom_tokenizer_file(spark, tokenizer_dir):
    docs = documents(spark, [(1, "One two\nthree")])
    tokenizer_path = tokenizer_dir / "word_bpe_49k.json"
    actual = count_by_pattern(docs, tokenizer=str(tokenizer_path))
    assert set(collect_rows(actual, "section", "n_tokens")) == {(0, 2), (1, 1)}


def test_handles_empty_input(no_documents):
    assert count_by_pattern(no_documents).collect() == []
