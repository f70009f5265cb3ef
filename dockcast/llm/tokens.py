"""Token ids of whole texts, encoding each different word once.

Both kinds of vocabulary used here never merge across a gap between a word and the
white space after it. So a text may be cut there, and its ids are those of its words
one after another. Words repeat far more often than not, so a worker keeps the ids of
those it has seen.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence

import regex
import sentencepiece
from tokenizers import Tokenizer

#: Unicode white space: the characters that the byte-level vocabulary splits at.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The parts of a text within which a byte-level vocabulary merges.
PARTS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
KEPT_WORDS = 1 << 18  # words after which a worker forgets those not met since as many before; at most about 80 MB
LONG_WORD = 256  # longer ones are encoded each time
SECTION = 1 << 20  # characters cut into words at once


class Known(dict):
    """Values by key, each computed when first asked for."""

    def __init__(self, compute: Callable):
        self.compute = compute
        self.before: dict = {}

    def age(self) -> None:
        """Forgets the keys that were not asked for since the last call, and keeps the others until the next."""
        self.before = dict(self)
        self.clear()

    def __missing__(self, key):
        value = self.before.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= LONG_WORD:
            self[key] = value
        return value


class WordEncoder:
    """Turns texts into packed ids (little-endian, 32 bits each).

    ``encode`` gives the ids of a word. A word is ``gap`` characters followed by
    others, so it starts with its white space; ids must not depend on what lies
    beyond a word. ``size`` is the number of different ids. The text is never
    shortened: a word may be as long as the text.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]], gap: str, size: int):
        self.encode, self.size = encode, size
        self.words = re.compile(f"[{gap}]*[^{gap}]+|[{gap}]+")
        self.border = re.compile(f"(?<=[^{gap}])(?=[{gap}])")
        self.known = Known(lambda word: array("I", encode(word)).tobytes())

    def sections(self, text: str) -> Iterator[str]:
        """The text in parts of about ``SECTION`` characters that end with a word."""
        start = 0
        while len(text) - start > SECTION and (border := self.border.search(text, start + SECTION)):
            yield text[start : border.start()]
            start = border.start()
        yield text[start:]

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        return [b"".join(map(self.section, self.sections(text))) for text in texts]

    def section(self, text: str) -> bytes:
        if len(self.known) > KEPT_WORDS:
            self.known.age()
        return b"".join(map(self.known.__getitem__, self.words.findall(text)))


def byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: its own if printable, else one from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


@functools.cache
def byte_level_encoder(path: str, markers: bool = True) -> WordEncoder:
    """Encoder of a byte-level BPE file of the tokenizers library.

    With ``markers`` a special token's string in a text becomes that token, which is
    the library's default; otherwise it is encoded like any other text.
    """
    full = Tokenizer.from_file(path)
    full.encode_special_tokens = not markers
    special = [t.content for t in full.get_added_tokens_decoder().values()] if markers else []
    model, written = full.model, byte_characters()

    def encode(word: str) -> list[int]:
        if any(s in word for s in special):
            return full.encode(word, add_special_tokens=False).ids
        if word.isascii() and word[0] == " " and word[1:].isalpha():  # a single part, written as it is
            return [token.id for token in model.tokenize(written[0x20] + word[1:])]
        # The model alone, on the same parts, takes half the time.
        parts = [p.encode().decode("latin-1").translate(written) for p in PARTS.findall(word)]
        return [token.id for part in parts for token in model.tokenize(part)]

    return WordEncoder(encode, SPACE, full.get_vocab_size())


@functools.cache
def piece_encoder(path: str) -> WordEncoder:
    """Encoder of a SentencePiece model, for texts that already start with its added space."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    space = [model.piece_to_id("\u2581")]  # the model adds no space to an empty text
    return WordEncoder(lambda word: model.encode(word[1:]) or space, " ", len(model))


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
