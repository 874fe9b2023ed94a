"""Word and shingle hashes of whole texts, computed on Arrow string buffers with NumPy.

Words are runs of bytes between white space, or runs of letters and digits;
both are found on the UTF-8 bytes of a whole batch at once.  A word's hash is a
polynomial over its bytes, taken as a difference of running sums, so the cost
per byte does not depend on how the text is cut into words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in blocks of about so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = np.random.default_rng(20240301).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _byte_table(test) -> np.ndarray:
    return np.array([test(i) for i in range(256)], dtype=bool)


WHITE_SPACE = _byte_table(lambda i: i == 32 or 9 <= i <= 13)
# Everything but ASCII letters, digits and the bytes of non-ASCII characters.
PUNCTUATION = _byte_table(lambda i: i < 128 and not chr(i).isalnum())
_LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)])
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            def run(base: int) -> np.ndarray:
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                return np.cumprod(steps, dtype=np.uint64)
            up, down = run(_BASE), run(_BASE_INVERSE)
            if n > 4 * BLOCK_BYTES:
                return up, down
            self.up, self.down = up, down
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    return starts, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``BLOCK_BYTES``: first row, end row, text starts within the block, its bytes."""
    starts, data = _string_buffers(texts)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(starts, starts[first] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, starts[first: end + 1] - starts[first], data[starts[first]: starts[end]]
        first = end


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray,
                values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of every span ``data[begin:end]``; ``begin`` must lie within the data."""
    up, down = _POWERS.upto(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up, out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def word_hashes(starts: np.ndarray, data: np.ndarray,
                separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """``(bounds, hashes)`` of a block: words ``bounds[r]:bounds[r + 1]`` belong to text ``r``.

    A-Z count as a-z.  A text without words has equal bounds.
    """
    n = len(data)
    if not n:
        return np.zeros(len(starts), dtype=np.int64), np.zeros(0, dtype=np.uint64)
    inside = np.zeros(n + 1, dtype=bool)
    np.logical_not(separators[data], out=inside[:n])
    cut = np.zeros(n + 1, dtype=bool)
    cut[starts] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:]
    ends = ~inside | cut
    ends[1:] &= inside[:-1]
    ends[0] = False
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return np.searchsorted(begin, starts), span_hashes(data, begin, end, _LOWER_VALUES)


def shingle_hashes(bounds: np.ndarray, words: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    rolled = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for i in range(size):
        rolled += words[i: i + len(rolled)] * _PLACE[i]
    rolled = mix(rolled)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(rolled[a: b - size + 1])
        elif b > a:
            yield mix(np.sum(words[a:b] * _PLACE[: b - a], keepdims=True, dtype=np.uint64))
        else:
            yield rolled[:0]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle set of every text of an Arrow array, in order; a null text counts as empty."""
    for _, _, starts, data in text_blocks(texts):
        yield from shingle_hashes(*word_hashes(starts, data), size)
