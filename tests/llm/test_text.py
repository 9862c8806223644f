"""Test that vectorised word tokenization and chunking match processing each text individually."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewise.llm.text import WordTokenizer, iter_text_chunks


@settings(deadline=None)
@given(st.lists(st.text("abÉß1 .\n-日本😀", max_size=30), max_size=5))
def test_tokens_match_regex_and_map_one_to_one_to_hashes(texts):
    words = WordTokenizer()(texts)
    expected = [re.findall(r"[abéß1]+|[日本]", text.lower()) for text in texts]
    tokens = words.spell(slice(None))
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


def test_joiner_is_kept_only_inside_words():
    assert WordTokenizer("*")(["a*b *c* d**e"]).spell(slice(None)) == [
        "a*b",
        "c",
        "d",
        "e",
    ]


def test_phrases_do_not_cross_text_boundaries():
    hashes, text_indices = WordTokenizer()(["a b c", "", "b c", "d"]).phrases(2)
    assert text_indices.tolist() == [0, 0, 2] and hashes[1] == hashes[2] != hashes[0]


def test_chunking_preserves_whole_texts_and_order():
    texts = ["x" * 500, None, "y", "z" * 90, ""]
    chunks = list(iter_text_chunks(pa.array(texts), 200))
    assert len(chunks) > 1 and [text for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]


def test_hashes_are_independent_of_chunk_size(monkeypatch):
    texts = ["kaki tona, " * 40 + "x" * 100 + " mora", "", "漢字 kaki"]
    expected = WordTokenizer()(texts).hashes
    monkeypatch.setattr("edgewise.llm.text.CHUNK_BYTES", 7)
    assert (
        WordTokenizer()(texts).hashes.tolist() == expected.tolist()
        and expected[0] == expected[-1]
    )
