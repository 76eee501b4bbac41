"""Tokenization of full texts using a ``tokenizers`` file.

No special tokens are added, and special token strings in the input are encoded as plain text. The
file is read on the driver and broadcast, so executors do not need a local copy.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from labledger.llm.batches import to_binary_array, lengths_to_offsets, flatten_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The split regex used by the byte-level pre-tokenizer.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space, then characters classified the same in all Unicode versions: Latin, Greek and Cyrillic.
_SIMPLE_WORD_PATTERN = r"^ [\t\n\r -~\x{a0}-\x{4ff}]*[!-~\x{a1}-\x{4ff}]$"
_MAX_SIMPLE_WORD_LENGTH = 256


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Build an encoder from the contents of a tokenizer file, cached per worker across tasks."""
    encoder_cls = (
        ByteLevelEncoder if _is_plain_byte_level(json.loads(definition)) else Encoder
    )
    return encoder_cls(definition)


class Encoder:
    """Generic encoder for any tokenizer. Returns flat arrays with per-text token offsets."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text's tokens."""
        id_lists = [self._encode(text).ids for text in texts.to_pylist()]
        return np.fromiter(chain(*id_lists), "<u4"), lengths_to_offsets(
            list(map(len, id_lists))
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends (code points in the joined texts) and per-text offsets."""
        strings = texts.to_pylist()
        spans_by_text = [
            np.array(self._encode(s).offsets, np.int64).reshape(-1, 2) for s in strings
        ]
        text_offsets = lengths_to_offsets(list(map(len, strings)))
        spans = np.concatenate(
            [
                text_spans + offset
                for text_spans, offset in zip(spans_by_text, text_offsets)
            ]
        )
        return (
            spans[:, 0],
            spans[:, 1],
            lengths_to_offsets(list(map(len, spans_by_text))),
        )

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)


class ByteLevelEncoder(Encoder):
    """Much faster equivalent of ``Encoder`` for byte-level BPE without normalisation.

    With these tokenizers, no token spans a non-whitespace character and the space that follows it.
    Texts are split into words at those points, and each distinct word in a batch is encoded once.
    Simple words are encoded in a single ``tiktoken`` call using the same vocabulary.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        byte_decoder = _build_byte_decoder()
        special_tokens = {
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        }
        vocabulary = self.tokenizer.get_vocab().items()
        ranks = {
            bytes(map(byte_decoder.get, text)): token_id
            for text, token_id in vocabulary
            if text not in special_tokens
        }
        self._merger = tiktoken.Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._ends_word = np.ones(256, bool)
        self._ends_word[
            [c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()]
        ] = False

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & self._ends_word[data[:-1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view("<u4"),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, token_offsets = self.ids(texts)
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        is_char_start = (flatten_bytes(texts)[0] & 0xC0) != 0x80
        cumulative_chars = np.cumsum(is_char_start, dtype=np.int64)
        first_byte = byte_offsets[:-1]
        last_byte = byte_offsets[1:] - 1
        return (
            cumulative_chars[first_byte] - 1,
            cumulative_chars[last_byte],
            token_offsets,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed into a binary value."""
        words = words.cast(pa.string())
        is_simple = np.array(pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN))
        is_simple &= pc.binary_length(words).to_numpy() <= _MAX_SIMPLE_WORD_LENGTH
        data, offsets = flatten_bytes(words.filter(is_simple))
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        simple_ids = to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        fallback_ids = to_binary_array(*super().ids(words.filter(~is_simple)))
        positions = np.where(
            is_simple, is_simple.cumsum(), len(simple_ids) + (~is_simple).cumsum()
        )
        return pa.concat_arrays([simple_ids, fallback_ids]).take(positions - 1)


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = "dropout", "continuing_subword_prefix", "end_of_word_suffix"
    if (
        definition["normalizer"]
        or definition["post_processor"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or not all(token["special"] for token in definition["added_tokens"])
        or not _build_byte_decoder().keys() <= model["vocab"].keys()
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes are unchanged; others start at U+0100."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }
