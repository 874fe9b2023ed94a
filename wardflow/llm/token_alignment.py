"""Match the tokens of two tokenizers on the same texts.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end at
the same byte, the text is cut into groups; tokens of one group are linked.
Cuts are found by merging the two lists of token ends.  All texts of a batch
are merged in lockstep: one vector holds a pair of pointers for each of them
and every step moves all pointers at once.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.shingles import text_blocks
from wardflow.llm.storage import saved
from wardflow.llm.token_shards import WordTokenizer
from wardflow.llm.word_memory import WordMemory, ranges

# Long texts are merged in stretches of so many tokens at once.
STRETCH = 64
# Steps after which finished stretches are cleared from the vectors.
CLEARED_EVERY = 16
_PAST, _DONE = 1 << 62, -1
# Rows that are handled at once, and groups above so many links that are listed by distinct tokens.
ROWS_AT_ONCE = 128
LARGE_GROUP = 1024
# Id pairs are held in one number: the second id takes the low bits.
_ID_BITS = 20
# Counted id pairs that one join broadcasts: about 100 MB in each executor.
BROADCAST_PAIRS = 2_000_000


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray,
                stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """Places where tokens of both lists end together: the numbers of tokens before each, in order.

    ``a_ends`` and ``b_ends`` are ascending byte offsets that close with the
    same one; ``a_starts`` are the first tokens of the texts within them.

    Each text is cut into stretches that are merged side by side.  A stretch
    runs on to the first common end at or after the start of the next, which
    is also the first that the next one finds.
    """
    if not len(a_ends):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.append(a_starts, len(a_ends)))
    pieces = -(-sizes // stretch)
    a = np.repeat(a_starts, pieces) + stretch * ranges(np.zeros(len(pieces), dtype=np.int64), pieces)
    stop = np.append(a_ends[a[1:]], a_ends[-1])
    b = np.searchsorted(b_ends, a_ends[a])
    # Pointers of finished stretches run on until the next clearing; past the end they stay in place.
    a_ends, b_ends = np.append(a_ends, _PAST), np.append(b_ends, _PAST)
    cut_a, cut_b = np.zeros(len(a_ends), dtype=bool), np.zeros(len(b_ends), dtype=bool)
    step = 0
    while len(a):
        at_a, at_b = a_ends.take(a), b_ends.take(b)
        cut = np.flatnonzero(at_a == at_b)
        cut_a[a.take(cut)] = True
        cut_b[b.take(cut)] = True
        stop[cut[at_a.take(cut) >= stop.take(cut)]] = _DONE
        a += at_a <= at_b
        b += at_b <= at_a
        step += 1
        if step % CLEARED_EVERY == 0 or len(a) < CLEARED_EVERY:
            left = np.flatnonzero(stop != _DONE)
            a, b, stop = a.take(left), b.take(left), stop.take(left)
        else:
            np.minimum(a, len(a_ends) - 1, out=a)
            np.minimum(b, len(b_ends) - 1, out=b)
    return np.flatnonzero(cut_a[:-1]) + 1, np.flatnonzero(cut_b[:-1]) + 1


class PieceTokenizer:
    """Ids of whole texts under a SentencePiece model, encoding each distinct word once.

    No token of the model may reach from a visible character to a space behind it.
    """

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]
        if any(" " in p.lstrip() for p in (b.decode("latin-1") for b in self.bytes)) or any(
                b.strip(b" ") and b.endswith(b" ") for b in self.bytes):
            raise ValueError("the model has tokens that reach across words")
        self.lengths = np.array([len(b) for b in self.bytes])
        self.space = self.model.piece_to_id("▁")
        self.memory = WordMemory(self._encode)

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The model puts a space before each text.
        found = self.model.encode([w[1:].decode() for w in words], num_threads=1)
        # A word that its tokens do not spell gets none, which shows in the length of its text.
        found = [ids if b"".join([self.bytes[i] for i in ids]) == word else [self.space] if word == b" " else []
                 for word, ids in zip(words, found)]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return sizes, np.fromiter((i for ids in found for i in ids), dtype=np.int32, count=int(sizes.sum()))

    def encode(self, starts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text of a block, and all ids in a row; texts must start with a space."""
        space = data == 32
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[starts[:-1][starts[:-1] < starts[1:]]] = True
        begin = np.flatnonzero(first)
        sizes, ids = self.memory.look_up(data, begin, np.append(begin[1:], len(data)))
        return np.diff(np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(begin, starts)]), ids


def _tokenizers(a_path: str, b_path: str) -> tuple[WordTokenizer, PieceTokenizer]:
    first = WordTokenizer(a_path)
    first.tokenizer.encode_special_tokens = True
    return first, PieceTokenizer(b_path)


def _slices(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for at in range(0, len(part), ROWS_AT_ONCE):
            yield part.slice(at, ROWS_AT_ONCE)


def _packed(sizes: np.ndarray, ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The ids of each row as 32-bit numbers: twice the id, and one more if a group ends with the token."""
    codes = ids.astype("<u4") << 1
    codes[cuts - 1] += 1
    ends = pa.array(4 * np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, ends.buffers()[1], pa.py_buffer(codes)])


def unpacked(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a packed column: tokens and groups in each row, all ids in a row, and all groups' sizes in a row."""
    _, ends, data = tokens.buffers()
    ends = np.frombuffer(ends, dtype=np.int32)[tokens.offset: tokens.offset + len(tokens) + 1]
    codes = np.frombuffer(data, dtype=np.uint8)[ends[0]: ends[-1]].view("<u4") if data else np.zeros(0, dtype="<u4")
    cuts = np.flatnonzero(codes & 1) + 1
    ends = (ends - ends[0]) // 4
    return (np.diff(ends), np.diff(np.searchsorted(cuts, ends, side="right")), (codes >> 1).astype(np.int64),
            np.diff(cuts, prepend=0))


def align_tokens(docs: DataFrame, a_tokenizer: str, b_tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokens of each text under two tokenizers, in groups that cover the same bytes.

    ``a_tokenizer`` is a byte-level tokenizer's JSON file, ``b_tokenizer`` a
    SentencePiece model; every executor can read both.  Texts are encoded with
    a space before them, and special tokens in them are plain text.

    Returns ``row``, a number of its own for every row; ``id_col``; ``n_a``,
    ``n_b`` and ``n_groups``, the tokens of both kinds and their groups; and
    ``a`` and ``b``, the tokens themselves in the form that ``unpacked``
    reads.  Texts that are null or empty, or that either tokenizer's tokens do
    not spell, have none.  The result is a written table.
    """
    def aligned(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _tokenizers(a_tokenizer, b_tokenizer)
        for part in _slices(parts):
            texts, at = part.column(1), 0
            for (a_sizes, a), (_, _, starts, data) in zip(first.encode(texts), text_blocks(texts)):
                rows = len(a_sizes)
                a = a.astype(np.int32)
                b_sizes, b = second.encode(starts, data) if len(data) else (a_sizes, a)
                a_bytes, b_bytes = first.token_bytes[a], second.lengths[b]
                row_a, row_b = np.repeat(np.arange(rows), a_sizes), np.repeat(np.arange(rows), b_sizes)
                spelled = ((np.bincount(row_a, a_bytes, rows) == np.diff(starts))
                           & (np.bincount(row_b, b_bytes, rows) == np.diff(starts)))
                if not spelled.all():
                    a, a_bytes, b, b_bytes = (x[spelled[r]] for x, r in ((a, row_a), (a_bytes, row_a), (b, row_b),
                                                                         (b_bytes, row_b)))
                    a_sizes, b_sizes = a_sizes * spelled, b_sizes * spelled
                ends = np.cumsum(a_sizes)
                cut_a, cut_b = common_ends(np.cumsum(a_bytes), np.cumsum(b_bytes), (ends - a_sizes)[a_sizes > 0])
                groups = np.diff(np.searchsorted(cut_a, ends, side="right"), prepend=0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(at, rows), *(pa.array(n, pa.int64()) for n in (a_sizes, b_sizes, groups)),
                     _packed(a_sizes, a, cut_a), _packed(b_sizes, b, cut_b)],
                    names=[id_col, "n_a", "n_b", "n_groups", "a", "b"])
                at += rows

    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col), F.when(text != "", F.concat(F.lit(" "), text)).alias("_text"))
    found = rows.mapInArrow(aligned, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_a bigint, n_b bigint, "
                                     "n_groups bigint, a binary, b binary")
    return saved(found.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens", ROWS_AT_ONCE)


def _row_links(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct id pairs linked in each row: row within ``part``, pair, and how often they are linked there."""
    _, groups, a, a_sizes = unpacked(part.column("a"))
    _, _, b, b_sizes = unpacked(part.column("b"))
    row = np.repeat(np.arange(len(groups)), groups)
    a_begin, b_begin = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    links = a_sizes * b_sizes
    small = links <= LARGE_GROUP
    n = links[small]
    place = ranges(np.zeros(len(n), dtype=np.int64), n)
    width = np.repeat(b_sizes[small], n)
    linked_a = a[np.repeat(a_begin[small], n) + place // width]
    linked_b = b[np.repeat(b_begin[small], n) + place % width]
    keys, times = np.unique(np.repeat(row[small], n) << 2 * _ID_BITS | linked_a << _ID_BITS | linked_b, return_counts=True)
    if not small.all():
        more = [(keys, times)]
        for g in np.flatnonzero(~small).tolist():
            ids_a, n_a = np.unique(a[a_begin[g]: a_begin[g] + a_sizes[g]], return_counts=True)
            ids_b, n_b = np.unique(b[b_begin[g]: b_begin[g] + b_sizes[g]], return_counts=True)
            more.append(((row[g] << 2 * _ID_BITS | ids_a[:, None] << _ID_BITS | ids_b).ravel(), np.outer(n_a, n_b).ravel()))
        keys, back = np.unique(np.concatenate([k for k, _ in more]), return_inverse=True)
        sums = np.zeros(len(keys), dtype=np.int64)
        np.add.at(sums, back, np.concatenate([t for _, t in more]))
        times = sums
    return keys >> 2 * _ID_BITS, keys & ((1 << 2 * _ID_BITS) - 1), times


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``times`` of each ``row``: the id pairs linked in a text and how often they are."""
    def listed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(parts):
            rows, pairs, times = _row_links(part)
            yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(rows)), pa.array(pairs), pa.array(times)],
                                             names=["row", "pair", "times"])

    return aligned.select("row", "a", "b").mapInArrow(listed, "row bigint, pair bigint, times bigint")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a_id``, ``b_id``, ``docs``, the number of texts that link them, and ``best``, whether no ``b_id`` has more.

    ``pair`` holds both ids in one number.  The table is at most as long as
    one vocabulary times the other; it is written.
    """
    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(parts):
            pairs, docs = np.unique(_row_links(part)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], names=["pair", "docs"])

    found = aligned.select("a", "b").mapInArrow(counted, "pair bigint, docs bigint")
    a_id = F.shiftright("pair", _ID_BITS)
    counts = (found.groupBy("pair").agg(F.sum("docs").alias("docs"))
              .select("pair", a_id.alias("a_id"), F.col("pair").bitwiseAND((1 << _ID_BITS) - 1).alias("b_id"), "docs")
              .withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a_id"))))
    return saved(counts, "pair-counts", ROWS_AT_ONCE)


def score_links(aligned: DataFrame, counts: DataFrame, most_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """For each ``row``: ``n_best``, its links to the best partner of their first token, and ``count_sum`` over all links.

    ``counts`` is the table of ``pair_counts``.  Links stay
    where they are: the counts are broadcast in slices of bounded size, and
    the texts read once for each slice.
    """
    slices = max(1, math.ceil(counts.count() / most_pairs))
    links = linked_pairs(aligned)
    parts = []
    for i in range(slices):
        some = counts.select("pair", "docs", "best").filter(F.pmod(F.xxhash64("pair"), F.lit(slices)) == i)
        parts.append(links.join(F.broadcast(some), "pair"))
    joined = functools.reduce(DataFrame.union, parts)
    scores = joined.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                       F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return saved(scores, "link-scores", ROWS_AT_ONCE)


def group_checksums(aligned: DataFrame) -> DataFrame:
    """``row``, ``n_links`` and ``groups_sha256``, the checksum of a text's groups written as ``a1,a2|b1;a3|b2``."""
    def written(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: np.ndarray = np.zeros(0, dtype=object)
        for part in _slices(parts):
            a_counts, groups, a, a_sizes = unpacked(part.column("a"))
            b_counts, _, b, b_sizes = unpacked(part.column("b"))
            top = max(int(a.max(initial=0)), int(b.max(initial=0))) + 1
            if 3 * top > len(names):
                names = np.array([f"{i}{mark}" for i in range(top) for mark in ",|;"], dtype=object)
            # Each group's tokens of the first kind, then those of the second; what follows a token depends on its place.
            sizes = np.stack([a_sizes, b_sizes], axis=1).ravel()
            ends = np.cumsum(sizes)
            codes = np.empty(len(a) + len(b), dtype=np.int64)
            codes[ranges((ends - sizes)[::2], a_sizes)] = a * 3
            codes[ranges((ends - sizes)[1::2], b_sizes)] = b * 3
            codes[ends[::2] - 1] += 1
            codes[ends[1::2] - 1] += 2
            words = names[codes].tolist()
            stops = np.cumsum(a_counts + b_counts).tolist()
            sums = [hashlib.sha256("".join(words[i:j])[:-1].encode()).hexdigest() if j > i else ""
                    for i, j in zip([0, *stops], stops)]
            links = np.bincount(np.repeat(np.arange(len(groups)), groups), a_sizes.astype(float) * b_sizes, len(groups))
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(links.astype(np.int64)), pa.array(sums, pa.string())],
                                             names=["row", "n_links", "groups_sha256"])

    found = aligned.select("row", "a", "b").mapInArrow(
        written, "row bigint, n_links bigint, groups_sha256 string")
    return saved(found, "group-checksums", ROWS_AT_ONCE)
