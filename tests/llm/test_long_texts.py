"""Test that processing a text in chunks preserves results and bounds peak memory. The abusive terms are made up."""

import os
import random
import tracemalloc
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewise.llm import language, simhash, text, transducer
from edgewise.llm.lexicon import Lexicon
from edgewise.llm.piece_model import read_piece_model
from edgewise.llm.tokenization import DEFAULT_MODEL
from edgewise.llm.toxicity import AbuseDetector
from tests.llm import corpus

FRAGMENTS = [" ", "   ", "\n", "." * 30, "ka " * 5, "to " * 11, "blorf ", ' "', '" ']
FRAGMENTS += "blorf $ * you said É 漢 😀".split()
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=120).map("".join), max_size=4
)


@contextmanager
def stretches_of(n_chars):
    with ExitStack() as stack:
        for module in (language, simhash, text, transducer):
            stack.enter_context(patch.object(module, "STRETCH_CHARS", n_chars))
        yield


@pytest.fixture(scope="module", params=["grams", "fingerprints", "abuse", "pieces"])
def read(request):
    if request.param == "grams":
        return language.NgramCounter(2**10)
    if request.param == "fingerprints":
        return lambda texts: [
            simhash._compute_simhash(doc, shingle_size)
            for doc in texts
            for shingle_size in (1, 4)
        ]
    if request.param == "abuse":
        return AbuseDetector(Lexicon({"blorf": 0.9}))
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    tokenizer = transducer.PieceTransducer(
        read_piece_model(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    return lambda texts: [ids.values.to_numpy() for ids in tokenizer.encode(texts)]


@settings(deadline=None, max_examples=60, database=None)
@given(texts=TEXTS_STRATEGY, n_chars=st.integers(1, 90))
def test_results_are_independent_of_chunk_size(read, texts, n_chars):
    expected = read(texts)
    with stretches_of(n_chars):
        np.testing.assert_equal(list(read(texts)), list(expected))


def test_quotations_and_context_cues_span_chunk_boundaries(read):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=length))
        for length in (2, 3_000, 0, 1_000, 1_000, 3)
    ]
    expected = read(texts)
    with stretches_of(101):
        np.testing.assert_equal(list(read(texts)), list(expected))


def test_peak_memory_is_bounded_by_multiple_of_text_length(read):
    long_text = corpus.generate_prose(random.Random(2), 2_000) * 40
    read([long_text[:20_000]])
    with stretches_of(2**12):
        tracemalloc.start()
        read([long_text])
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert peak_bytes < 14 * len(long_text)
