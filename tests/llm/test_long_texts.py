"""Test that peak worker memory for a very long text stays within a small multiple of its size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from labledger.llm.language import CharNgramHasher, LanguageModel
from labledger.llm.quality import ByteCNN
from labledger.llm.simhash import fingerprint
from labledger.llm.toxicity import ToxicityModel

GRAMS = CharNgramHasher(bits=4)
TEXT_PROCESSORS = {
    "language": LanguageModel(
        ("x",), np.zeros(1), np.zeros((1, 17), np.float32), GRAMS
    ).predict,
    "quality": ByteCNN.untrained(32, 16, np.random.default_rng(0)).probabilities,
    "simhash": lambda texts: fingerprint(texts[0].as_buffer().to_pybytes(), 4),
    "toxicity": ToxicityModel.of_terms({"oaf": 1.0}).probabilities,
}


@pytest.mark.parametrize("name", TEXT_PROCESSORS)
def test_peak_memory_is_bounded_relative_to_text_size(name):
    process = TEXT_PROCESSORS[name]
    texts = pa.array(["Übermorgen regnet es vielleicht. " * 150_000])
    process(pa.array(["This fills the tables that are built only once."]))
    tracemalloc.start()
    try:
        process(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * texts.nbytes
