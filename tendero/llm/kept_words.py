"""A bounded table of words already worked out by this worker.

Most words of a corpus repeat, so what an encoder makes of a word is kept. The table has two
generations: when the newer one is full it becomes the older one, and words still in use move
back as they occur. Common words therefore stay, and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

#: Words per generation, and the longest word that is kept beyond its batch of texts.
KEPT_WORDS = 400_000
LONGEST_KEPT = 60


class KeptWords:
    """``make`` turns a list of new words into one value for each."""

    def __init__(self, make: Callable[[list[str]], Iterable[Any]], size: int = KEPT_WORDS):
        self._make, self._size = make, size
        self._new: dict[str, Any] = {}
        self._old: dict[str, Any] = {}
        self._passing: list[str] = []

    def of(self, texts: Iterable[Sequence[str]]) -> dict[str, Any]:
        """A table with a value for every word of ``texts``; valid until the next call."""
        for word in self._passing:
            del self._new[word]
        if len(self._new) > self._size:
            self._old, self._new = self._new, {}
        unseen = []
        for word in set().union(*texts).difference(self._new):
            value = self._old.get(word)
            if value is None:
                unseen.append(word)
            else:
                self._new[word] = value
        self._new.update(zip(unseen, self._make(unseen)))
        self._passing = [word for word in unseen if len(word) > LONGEST_KEPT]
        return self._new

    def forget(self) -> None:
        """Give the memory back; a worker process outlives its tasks."""
        self._new, self._old, self._passing = {}, {}, []
