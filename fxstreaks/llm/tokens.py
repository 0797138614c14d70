"""Encode texts with a vocabulary file of the ``tokenizers`` library, quickly.

Meant for byte-level BPE vocabularies that drop white space, lower-case the
text and encode each word by itself. Such a text's ids are those of its words
in a row, so each worker keeps the ids of the words that it has seen and runs
the BPE model for new words only. Texts that need the tokenizer's own
normaliser (characters from U+0130 on) or hold one of its special tokens are
encoded as a whole. The ids are the same either way.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 250_000
_SIMPLE = range(0x130)
_LETTERS = "".join(chr(c) for c in _SIMPLE if unicodedata.category(chr(c))[0] == "L")
_NUMBERS = "".join(chr(c) for c in _SIMPLE if unicodedata.category(chr(c))[0] == "N")
# The vocabulary's split pattern for words without white space.
_PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}]+")
# Control characters at which Python splits words and the tokenizer does not, and what only it normalises.
_UNUSUAL = re.compile("[\x1c-\x1fİ-\U0010ffff]")


def byte_letters() -> list[str]:
    """Byte-level BPE's letter for each byte: itself if visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class _WordIds(dict):
    """Ids by word; a word that is missing is encoded and kept."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.letters = str.maketrans(dict(enumerate(byte_letters())))

    def __missing__(self, word: str) -> bytes:
        pieces = _PIECE.findall(word)
        if len(pieces) > 1:
            found = b"".join([self[piece] for piece in pieces])
        else:
            letters = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
            found = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(letters)])
        self[word] = found
        return found


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = _WordIds(self.tokenizer)

    def encode(self, text: str) -> bytes:
        low = text.lower()
        if _UNUSUAL.search(text) or any(token in low for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, low.split()))


_loaded: dict[str, WordEncoder] = {}


def encoder(vocabulary: str) -> WordEncoder:
    """The worker's encoder for the content of a vocabulary file, made once."""
    if vocabulary not in _loaded:
        _loaded.clear()
        _loaded[vocabulary] = WordEncoder(vocabulary)
    return _loaded[vocabulary]
