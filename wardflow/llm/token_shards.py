"""Tokenized documents in binary shards, one wavelet matrix per file."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.shingles import span_hashes, text_blocks
from wardflow.llm.storage import saved
from wardflow.llm.wavelet_matrix import read_shard, write_shard

END_ID = 0
# A shard is closed once it holds so many ids; a longer document makes a longer shard.
SHARD_IDS = 4_000_000
# Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

_SPACE, _PUNCTUATION, _WORD = 0, 1, 2
_KIND = np.array([_SPACE if i == 32 or 9 <= i <= 13 else _WORD if i > 127 or chr(i).isalnum() else _PUNCTUATION
                  for i in range(256)], dtype=np.uint8)
# Lead bytes of characters that may be neither Latin letters nor ASCII, and control characters that some
# definitions of white space include.
_UNUSUAL = np.array([i == 0xC2 or i >= 0xC9 or 0x1C <= i <= 0x1F for i in range(256)])


def piece_starts(starts: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Places where a byte-level tokenizer always cuts, whatever stands around them.

    It cuts between letters, punctuation and white space, except that one
    space joins what follows and an apostrophe may join the letters after it.
    Before a visible character, the last white space of a run stands apart
    from the others; at the end of a text the run stays whole.
    """
    kind = _KIND[data]
    last = (kind[:-1] == _SPACE) & (kind[1:] != _SPACE)
    last[starts[(starts > 0) & (starts < len(data))] - 1] = False
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (kind[1:] != kind[:-1]) & (data[:-1] != 32) & ~((data[:-1] == 39) & (kind[1:] == _WORD))
    cut[:-2] |= last
    cut[starts] = True
    return np.flatnonzero(cut[:-1])


class WordTokenizer:
    """Token ids of whole texts, calling the tokenizer once for each distinct word.

    The result equals that of encoding each text whole: texts are cut only
    where the tokenizer cuts, and texts with characters outside ASCII and
    Latin letters are passed to it uncut.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        # Spark runs one task for each core, so threads within a task only cost memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size() + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of the words seen, and the number of each word in order of arrival.
        self.known = np.zeros(0, dtype=np.uint64)
        self.numbers = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1 << 14, dtype=np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode new words; those that start with a space and a visible character are safe to join."""
        safe = [w[:1] == b" " and len(w) > 1 and not w[1:2].isspace() and b"<|" not in w for w in words]
        joined = [i for i, s in enumerate(safe) if s]
        found: list = [None] * len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        runs = [joined[i: i + 256] for i in range(0, len(joined), 256)]
        for run, ids in zip(runs, self._encode([b"".join([words[i] for i in run]).decode() for run in runs])):
            ids = np.array(ids, dtype=np.uint32)
            ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(lengths[run])) + 1
            for i, a, b in zip(run, [0, *ends[:-1].tolist()], ends.tolist()):
                found[i] = ids[a:b]
        alone = [i for i, s in enumerate(safe) if not s]
        for i, ids in zip(alone, self._encode([words[i].decode() for i in alone])):
            found[i] = np.array(ids, dtype=np.uint32)
        n = len(self.known)
        used = int(self.ends[n])
        ends = used + np.cumsum([len(x) for x in found])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(found) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[used: ends[-1]] = np.concatenate(found)
        self.ends[n + 1: n + 1 + len(found)] = ends
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.numbers = np.insert(self.numbers, at, np.arange(n, n + len(found)))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of texts as ``(counts, ids)``: the number of ids of each text, and all of them in a row."""
        for first, end, starts, data in text_blocks(texts):
            if not len(data):
                yield np.zeros(end - first, dtype=np.int64), np.zeros(0, dtype=np.uint32)
                continue
            odd = _UNUSUAL[data]
            odd[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
            special = (data[:-1] == 60) & (data[1:] == 124)
            odd[:-1] |= special
            seen = np.concatenate([[0], np.cumsum(odd)])
            whole = seen[starts[1:]] > seen[starts[:-1]]
            at = piece_starts(starts, data)
            stop = np.append(at[1:], len(data))
            row = np.searchsorted(starts, at, side="right") - 1
            plain = ~whole[row]
            at, stop, row = at[plain], stop[plain], row[plain]
            hashes, back = np.unique(span_hashes(data, at, stop), return_inverse=True)
            if len(self.known) > REMEMBERED_WORDS:
                self._forget()
            sample = np.empty(len(hashes), dtype=np.int64)
            sample[back] = np.arange(len(back))
            new = np.flatnonzero(np.searchsorted(self.known, hashes) == np.searchsorted(self.known, hashes, side="right"))
            if len(new):
                raw = data.tobytes()
                at_new, stop_new = at[sample[new]].tolist(), stop[sample[new]].tolist()
                self._learn(hashes[new], [raw[a:b] for a, b in zip(at_new, stop_new)])
            words = self.numbers[np.searchsorted(self.known, hashes)][back]
            sizes = self.ends[words + 1] - self.ends[words]
            total = np.cumsum(sizes)
            ids = self.ids[np.repeat(self.ends[words + 1] - total, sizes) + np.arange(total[-1] if len(total) else 0)]
            counts = np.bincount(row, sizes, end - first).astype(np.int64)
            if whole.any():
                parts = np.split(ids, np.cumsum(counts)[:-1])
                odd_rows = np.flatnonzero(whole).tolist()
                raw = data.tobytes()
                for r, own in zip(odd_rows, self._encode([raw[starts[r]: starts[r + 1]].decode() for r in odd_rows])):
                    parts[r], counts[r] = np.array(own, dtype=np.uint32), len(own)
                ids = np.concatenate(parts)
            yield counts, ids


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                       shard_ids: int = SHARD_IDS) -> None:
    """Tokenize whole texts and write them in ascending id order, one shard per file under ``path``.

    Each document's ids are followed by ``END_ID``; a null text counts as
    empty.  ``tokenizer`` is a file that every executor can read.  Shards are
    raw bytes, so any program can open them; Spark's writer commits them, so
    a lost task leaves nothing behind.
    """
    def shards(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        names: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            data = write_shard(np.concatenate(ids), np.concatenate(names), np.concatenate(sizes))
            for kept in (names, sizes, ids):
                kept.clear()
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["value"])

        for part in parts:
            keys, at = part.column(0).to_numpy(zero_copy_only=False), 0
            for counts, found in encoder.encode(part.column(1)):
                names.append(keys[at: at + len(counts)])
                sizes.append(counts + 1)
                ids.append(np.insert(found, np.cumsum(counts), END_ID))
                at += len(counts)
                if sum(map(len, ids)) >= shard_ids:
                    yield shard()
        if names:
            yield shard()

    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).repartitionByRange(
        "id").sortWithinPartitions("id")
    (ordered.mapInArrow(shards, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shards under ``path``.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (CRC-32 of the ids as little-endian 32-bit integers).
    """
    def documents(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for data in part.column(0):
                matrix, names, sizes = read_shard(data.as_buffer())
                ids = matrix.ids().astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[4 * a: 4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(names), pa.array(np.full(len(names), names[0])), pa.array(ends - sizes), pa.array(sizes),
                    pa.array(sums, pa.int64())], names=["doc_id", "shard", "before", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary").load(path)
    docs = saved(files.select("content").mapInArrow(
        documents, "doc_id bigint, shard bigint, before bigint, n_tokens bigint, ids_crc32 bigint"), "token-counts")
    # One row per shard file; their running total gives each shard's place in the whole sequence.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = docs.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return docs.join(shards, "shard").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
