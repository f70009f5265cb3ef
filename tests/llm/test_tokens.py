"""Ids of cut texts equal those of the whole text."""

from __future__ import annotations

import functools
import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockcast.llm import tokens
from tests.llm import rows

#: Pieces that border on each other in awkward ways; made up for the test.
PIECES = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", " ", "​", "　", "'s", "'", "word", "Über", "12", "!?", "é", "<|endoftext|>", "<s>", "日本", "🙂", "\x00"]
awkward = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@functools.cache
def full_tokenizer(vocabularies, plain):
    full = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    full.encode_special_tokens = plain
    return full


def whole(vocabularies, text, plain=False):
    return full_tokenizer(vocabularies, plain).encode(text, add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.lists(awkward, min_size=1, max_size=5))
def test_byte_level_words(texts):
    path = tokens.vocabulary("byte_bpe_50k.json")
    for markers in (True, False):
        got = tokens.byte_level_encoder(path, markers)(texts)
        assert [np.frombuffer(x, "<u4").tolist() for x in got] == [whole(os.environ["TOKENIZER_DIR"], t, not markers) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(awkward, min_size=1, max_size=5))
def test_pieces(texts):
    path = tokens.vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = tokens.piece_encoder(path)([" " + t for t in texts])
    for text, ids in zip(texts, got):
        if text:
            assert np.frombuffer(ids, "<u4").tolist() == model.encode(text)


@pytest.mark.parametrize("text", [" " * 1_000_000, "\n" * 1_000_000, "x" * 1_200_000, rows.prose(3, 400_000)], ids=["spaces", "lines", "one word", "prose"])
def test_very_long_texts(vocabularies, text):
    got = tokens.byte_level_encoder(os.path.join(vocabularies, "byte_bpe_50k.json"))(["a", text, ""])
    assert np.frombuffer(got[1], "<u4").tolist() == whole(vocabularies, text)
    assert got[0] and got[2] == b""


def test_memory_of_words_is_bounded_within_a_call(vocabularies, monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 50)
    full = full_tokenizer(vocabularies, False)
    encoder = tokens.WordEncoder(lambda word: full.encode(word, add_special_tokens=False).ids, tokens.SPACE, 1)
    texts = [" ".join(f"n{i}x{k}" for k in range(20)) + " again" for i in range(40)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder(texts)] == [whole(vocabularies, t) for t in texts]
    assert len(encoder.known) <= 50 + 21
    assert len(encoder.known.before) <= 50 + 21
