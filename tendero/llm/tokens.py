"""Token ids of whole texts, with each distinct word encoded only once per worker.

Byte-level and word-level tokenizers always begin a new token at a single space between two
characters that are not white space. A text may therefore be cut there, and the ids of its
parts joined, without changing a single id. Most words of a corpus repeat, so their ids come
from a dictionary; the tokenizer itself only sees words that are new to the worker.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

from tendero.llm.kept_words import KeptWords

_ODD_SPACE = re.compile(r" \s")
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")


class WordCachedEncoder:
    """Encodes texts to little-endian ids of ``id_bytes`` bytes each."""

    def __init__(self, spec: str):
        self._tokenizer = Tokenizer.from_str(spec)
        self.id_bytes = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.id_bytes}")
        self._words = KeptWords(self._encode_new)

    def _parts(self, text: str) -> list[str]:
        if _ODD_SPACE.search(text):
            return _SAFE_CUT.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, without any special tokens added."""
        parts = [self._parts(text) for text in texts]
        known = self._words.of(parts)
        return [b"".join([known[part] for part in one]) for one in parts]

    def _encode_new(self, words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), 5000):
            for got in self._tokenizer.encode_batch_fast(words[at : at + 5000], add_special_tokens=False):
                yield np.asarray(got.ids, self.dtype).tobytes()


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> WordCachedEncoder:
    """The worker's encoder for a tokenizer given as its JSON text."""
    return WordCachedEncoder(spec)


def tokenizer_json(path: str) -> str:
    """The tokenizer file's text; tasks get it with their code and need no file of their own."""
    with open(path, encoding="utf-8") as file:
        return file.read()
