"""Remember the token ids of words, so that each distinct word is encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from wardflow.llm.shingles import span_hashes

# Words that are remembered before the memory starts afresh.
REMEMBERED_WORDS = 1_000_000


def ranges(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``begin[i] .. begin[i] + sizes[i] - 1`` of every ``i``, in a row."""
    total = np.cumsum(sizes)
    return np.repeat(begin - total + sizes, sizes) + np.arange(total[-1] if len(total) else 0)


class WordMemory:
    """Token ids by word, found by 64-bit hashes of the words' bytes.

    ``encode`` takes a list of words and returns how many ids each of them has, and all ids in a row.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 most_words: int = REMEMBERED_WORDS) -> None:
        self.encode, self.most_words = encode, most_words
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.places = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.used = 0

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        sizes, ids = self.encode(words)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used: self.used + len(ids)] = ids
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.places = np.insert(self.places, at, self.used + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.used += len(ids)

    def look_up(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of every word ``data[begin:end]``, and all ids in a row."""
        if not len(begin):
            return np.zeros(0, dtype=np.int64), self.ids[:0]
        hashes, first, back = np.unique(span_hashes(data, begin, end), return_index=True, return_inverse=True)
        if len(self.hashes) > self.most_words:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b] for a, b in zip(begin[first[new]].tolist(), end[first[new]].tolist())])
        at = np.searchsorted(self.hashes, hashes)[back]
        return self.sizes[at], self.ids[ranges(self.places[at], self.sizes[at])]
