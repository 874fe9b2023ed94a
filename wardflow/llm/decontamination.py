"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes the words at fixed places of a window and ignores the others, so
a passage with some words replaced still shares seeds with its original.
Around every seed that a document shares with a benchmark item, the two are
aligned and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.shingles import PUNCTUATION, mix, text_blocks, word_hashes
from wardflow.llm.storage import saved

# A passage counts when, of so many aligned words in a row or more, this share is equal.
PASSAGE_WORDS = 13
EQUAL_SHARE = 0.8
# Places of a window that seeds read, by the least number of words of the items they serve.  However the
# unequal words of a passage are placed, one seed falls between them.
MASKS = {
    13: ("110000010111", "1110111", "1011001011"),
    10: ("11100101", "11111", "100101011"),
    5: ("1111", "11101", "11011", "10111"),
    4: ("1111",),
    3: ("111",),
    2: ("11",),
    1: ("1",),
}
# Seeds of the benchmark that one pass over the documents holds in memory.
SEEDS_PER_PASS = 3_000_000
# Shared seeds, or aligned words, that are handled at once.
BLOCK = 1 << 20

# Characters of scripts written without spaces, and everything outside ASCII that is no letter, mark or digit.
_APART = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])|[^\x00-\x7F\pL\pM\pN]"
_FACTORS = np.random.default_rng(20240303).integers(0, 1 << 63, PASSAGE_WORDS, dtype=np.uint64) | np.uint64(1)


def _spaced(texts: pa.Array) -> pa.Array:
    """Texts in which every character of a script without spaces is a word of its own."""
    return pc.replace_substring_regex(texts, pattern=_APART, replacement=r" \1 ")


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The seed that starts at each word, for words of one or several texts in a row."""
    out = np.zeros(max(len(words) - len(mask) + 1, 0), dtype=np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            out += words[i: i + len(out)] * _FACTORS[i]
    return mix(out)


def _words_left(bounds: np.ndarray) -> np.ndarray:
    """For each word, the number of words from it to the end of its text."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def _blocks(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of entries whose sizes add up to about ``BLOCK``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
        yield slice(a, b)


def _counted(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(entry, place)`` for entries of several places each: 0, 1, ... within every entry."""
    entry = np.repeat(np.arange(len(sizes)), sizes)
    return entry, np.arange(len(entry)) - (np.cumsum(sizes) - sizes)[entry]


class _Benchmark:
    """Seeds of a block of items, sorted for lookup, and the items' words."""

    def __init__(self, ids: np.ndarray, texts: pa.Array) -> None:
        bounds, words = [np.zeros(1, dtype=np.int64)], []
        for _, _, starts, data in text_blocks(_spaced(texts)):
            own, hashes = word_hashes(starts, data, PUNCTUATION)
            bounds.append(bounds[-1][-1] + own[1:])
            words.append(hashes)
        self.ids, self.bounds = ids, np.concatenate(bounds)
        self.words = np.concatenate(words) if words else np.zeros(0, dtype=np.uint64)
        sizes, left = np.diff(self.bounds), _words_left(self.bounds)
        least = np.array(sorted(MASKS))
        served_by = np.repeat(least[np.searchsorted(least, sizes, side="right") - 1], sizes)
        self.tables = []
        for words_of_item, masks in MASKS.items():
            for mask in masks:
                at = np.flatnonzero((served_by == words_of_item) & (left >= len(mask)))
                if len(at):
                    seeds = _seeds(self.words, mask)[at]
                    order = np.argsort(seeds, kind="stable")
                    self.tables.append((mask, seeds[order], at[order]))

    def alignments(self, bounds: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document word and first item word of each distinct alignment with a shared seed."""
        left, found = _words_left(bounds), [np.zeros(0, dtype=np.int64)]
        before = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
        item_before = np.arange(len(self.words)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        for mask, known, places in self.tables:
            at = np.flatnonzero(left >= len(mask))
            seeds = _seeds(words, mask)[at]
            first = np.searchsorted(known, seeds)
            hit = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == seeds)
            count = np.searchsorted(known, seeds[hit], side="right") - first[hit]
            for run in _blocks(count):
                entry, nth = _counted(count[run])
                word, item_word = at[hit[run]][entry], places[first[hit[run]][entry] + nth]
                back = np.minimum(before[word], item_before[item_word])
                found.append(np.unique((word - back) * len(self.words) + item_word - back))
        return np.divmod(np.unique(np.concatenate(found)), max(len(self.words), 1))

    def passages(self, bounds: np.ndarray, words: np.ndarray) -> Iterator[np.ndarray]:
        """Rows of text, item, first word and equal words of the confirmed passages."""
        word, item_word = self.alignments(bounds, words)
        text = np.searchsorted(bounds, word, side="right") - 1
        item = np.searchsorted(self.bounds, item_word, side="right") - 1
        size = np.minimum(bounds[text + 1] - word, self.bounds[item + 1] - item_word)
        least = np.minimum(PASSAGE_WORDS, np.diff(self.bounds)[item])
        long = np.flatnonzero(size >= least)
        for run in _blocks(size[long]):
            rows = long[run]
            # Place 0 of each alignment stands before its first word.
            entry, place = _counted(size[rows] + 1)
            equal = words[word[rows][entry] + place - 1] == self.words[item_word[rows][entry] + place - 1]
            equal &= place > 0
            # The sum rises over a stretch just when enough of its words are equal.  Each alignment
            # starts far below the one before, so the lowest sum so far is its own.
            sums = np.cumsum(100 * equal - round(100 * EQUAL_SHARE)) - 200 * len(entry) * entry
            lowest = np.minimum.accumulate(sums)
            end = np.flatnonzero(place >= least[rows][entry])
            good = np.unique(entry[end[sums[end] >= lowest[end - least[rows][entry[end]]]]])
            total = np.bincount(entry, equal, len(rows)).astype(np.int64)
            kept = rows[good]
            yield np.stack([text[kept], item[kept], word[kept] - bounds[text[kept]], total[good]], axis=1)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    Returns ``<id_col>``, ``<item_col>``, ``first_word`` (place in the document
    where the two are aligned, from 0) and ``equal_words`` (words equal under
    that alignment), one row per pair.  Words are runs of letters and digits,
    compared without case; in scripts written without spaces each character is
    a word.  A passage has at least ``PASSAGE_WORDS`` words, or the whole item
    if that is shorter, of which ``EQUAL_SHARE`` are equal.  So an item of one
    word is found wherever that word stands.  Texts without words match nothing.

    The documents are never shuffled.  Each pass over them holds one block of
    items of bounded size; a benchmark too large for one block takes more passes.
    """
    spark = docs.sparkSession
    items = saved(benchmark.select(F.col(item_col).cast("bigint").alias("item"),
                                   F.lower(item_text_col).alias("text")).where("text is not null"), "items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size * max(map(len, MASKS.values())) // (4 * SEEDS_PER_PASS)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.lower(text_col).alias("text"))
    found = None
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).toArrow()
        held = spark.sparkContext.broadcast((block.column("item").to_pylist(), block.column("text").to_pylist()))
        part = texts.mapInArrow(_matcher(held), "doc bigint, item bigint, first_word bigint, equal_words bigint")
        found = part if found is None else found.unionByName(part)
    best = F.max_by(F.struct("first_word", "equal_words"), F.struct("equal_words", -F.col("first_word")))
    return found.groupBy("doc", "item").agg(best.alias("best")).select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col), "best.first_word", "best.equal_words")


def _matcher(held):
    def match(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = held.value
        benchmark = _Benchmark(np.array(ids, dtype=np.int64), pa.array(texts, pa.large_string()))
        for part in parts:
            docs = part.column(0).to_numpy(zero_copy_only=False)
            found = [np.zeros((0, 4), dtype=np.int64)]
            for first, _, starts, data in text_blocks(_spaced(part.column(1))):
                for rows in benchmark.passages(*word_hashes(starts, data, PUNCTUATION)):
                    rows[:, 0], rows[:, 1] = docs[first + rows[:, 0]], benchmark.ids[rows[:, 1]]
                    found.append(rows)
            columns = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(columns[:, i]) for i in range(4)],
                                             names=["doc", "item", "first_word", "equal_words"])

    return match


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns."""
    leaks = saved(benchmark_passages(docs, benchmark, id_col, text_col).select(id_col).distinct(), "leaks")
    return docs.join(leaks, id_col, "left_anti")
