"""The article text of web pages, by a linear-chain conditional random field.

The field labels a page's leaf blocks as text or not.  It reads the elements
around a block, simple statistics of the block and the label of its neighbour,
is fitted on labelled pages, and is decoded with the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm import labelled_pages
from wardflow.llm.html_blocks import Block, leaf_blocks

_WORD = re.compile(r"[a-z]+")
# Tags that say nothing about a block's role.
_NEUTRAL = {"html", "body", "div", "span", "b", "i", "em", "strong", "a", "tbody", "tr", "ul"}


@lru_cache(1 << 16)
def _around(path: tuple[str, ...]) -> frozenset[str]:
    """One feature for each telling tag and each class, id or role word around a block."""
    found = set()
    for element in path:
        tag, _, marks = element.partition(" ")
        if tag not in _NEUTRAL:
            found.add(f"in:{tag}")
        for word in _WORD.findall(marks):
            found.add("mark:" + (word[:-1] if len(word) > 2 and word.endswith("s") else word))
    return frozenset(found)


def block_features(block: Block) -> frozenset[str]:
    found = {"any"}
    if 2 * block.linked > len(block.text):
        found.add("mostly link")
    if block.text[-1] in ".!?:\"')":
        found.add("ends a sentence")
    if len(block.text) > 120:
        found.add("long")
    return _around(block.path) | found


class ChainField:
    """Binary conditional random field: a weight per feature for "text", and one per pair of neighbouring labels."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray) -> None:
        self.weights, self.steps = weights, steps

    def decode(self, blocks: Sequence[Block]) -> list[bool]:
        """The most probable labels of a page's blocks."""
        (stay_0, to_1), (to_0, stay_1) = self.steps.tolist()
        zero, one, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            weight = sum(self.weights.get(f, 0.0) for f in block_features(block))
            if i:
                back.append((one + to_0 > zero + stay_0, one + stay_1 >= zero + to_1))
                zero, one = max(zero + stay_0, one + to_0), max(zero + to_1, one + stay_1)
            one += weight
        labels = [one >= zero] if blocks else []
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def fit_field(pages: Sequence[tuple[Sequence[Block], Sequence[bool]]], rounds: int = 400, rate: float = 0.1,
              l2: float = 0.02) -> ChainField:
    """Maximise the likelihood of labelled pages; forward and backward sums give the gradient."""
    names = sorted({f for blocks, _ in pages for b in blocks for f in block_features(b)})
    place = {f: i for i, f in enumerate(names)}
    inputs = []
    for blocks, labels in pages:
        x = np.zeros((len(blocks), len(names)))
        for row, b in zip(x, blocks):
            row[[place[f] for f in block_features(b)]] = 1
        inputs.append((x, np.array(labels, dtype=int)))
    w = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, rounds + 1):
        gradient = -l2 * w
        steps = w[-4:].reshape(2, 2)
        for x, y in inputs:
            own = np.stack([np.zeros(len(x)), x @ w[:-4]], axis=1)
            ahead, behind = own.copy(), np.zeros_like(own)
            for i in range(1, len(x)):
                ahead[i] += np.logaddexp(*(ahead[i - 1][:, None] + steps))
            for i in range(len(x) - 2, -1, -1):
                behind[i] = np.logaddexp(*(steps + own[i + 1] + behind[i + 1]).T)
            total = np.logaddexp(*ahead[-1])
            gradient[:-4] += x.T @ (y - np.exp(ahead + behind - total)[:, 1])
            both = np.exp(ahead[:-1, :, None] + steps + (own + behind)[1:, None, :] - total).sum(axis=0)
            np.add.at(both, (y[:-1], y[1:]), -1)
            gradient[-4:] -= both.ravel()
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        w += rate * mean / (1 - 0.9 ** t) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return ChainField(dict(zip(names, w[:-4].tolist())), w[-4:].reshape(2, 2))


def labelled_blocks(page: str, mark: str = labelled_pages.MARK) -> tuple[list[Block], list[bool]]:
    """Blocks and labels of a page that marks its text by a class; the mark itself is taken out."""
    blocks = leaf_blocks(page)
    labels = [any(mark in element for element in b.path) for b in blocks]
    return [b._replace(path=tuple(e.replace(mark, "").strip() for e in b.path)) for b in blocks], labels


def main_text(field: ChainField, page: str | None) -> str:
    """Blocks labelled as text, one per line."""
    blocks = leaf_blocks(page or "")
    return "\n".join(b.text for b, kept in zip(blocks, field.decode(blocks)) if kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      training: Sequence[str] = labelled_pages.PAGES) -> DataFrame:
    """``<id_col>``, ``<url_col>``, ``text`` and ``n_chars`` (code points) of every page.

    A null or empty page, or one without an article, has an empty text.
    ``training`` holds pages whose text carries the class ``main-text``.
    """
    field = fit_field([labelled_blocks(p) for p in training])

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = [main_text(field, p.as_py()) for p in part.column(2)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=[id_col, url_col, "text", "n_chars"])

    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col))
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(
        extract, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string, n_chars bigint")
