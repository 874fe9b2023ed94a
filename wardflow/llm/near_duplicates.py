"""Near-duplicate documents by HyperMinHash registers.

Every document is a set of word shingles, hashed into ``BANDS * ROWS`` buckets.
Of each bucket's smallest hash only the count of leading zeros and the ten
bits after the first one are kept (16 bits).
Documents that agree on all registers of a band are candidates; a
collision-corrected Jaccard estimate from all registers discards most false
ones, and the rest are compared on their full shingle sets.

Work stays linear in large groups of copies: equal sets are one class with one
representative, and a band's bucket first links each member only to the
smallest one.  After these links are contracted, members of a bucket that
still lie in different components are compared with each other inside a task,
which returns confirmed links only.  So no link that the bands found is lost,
and no table of pairs grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.blocks import in_blocks, pairs_within, whole_groups
from wardflow.llm.components import connected_components
from wardflow.llm.shingles import mix, shingle_sets
from wardflow.llm.storage import saved

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
# A pair of similarity 0.8 agrees on a band of 6 registers with probability
# 0.26, so 32 bands miss it with probability 6e-5; at 0.5 a band agrees in 1.6%.
BANDS = 32
ROWS = 6
MANTISSA_BITS = 10
# Candidates estimated this far under the threshold are dropped: over six
# standard errors of an estimate from 192 registers.
ESTIMATE_MARGIN = 0.2
# Members of a bucket that one task compares at once.
BLOCK_ROWS = 512

_REGISTERS = BANDS * ROWS
_WIDTH = (1 << 64) // _REGISTERS + 1
_EDGES = np.array([i * _WIDTH for i in range(_REGISTERS)], dtype=np.uint64)
_ROOM = np.uint64(64 - _WIDTH.bit_length())
_RNG = np.random.default_rng(20240302)
_FLIPS = _RNG.integers(0, 1 << 63, _REGISTERS, dtype=np.uint64)[:, None]
_FACTORS = (_RNG.integers(0, 1 << 63, _REGISTERS, dtype=np.uint64) | np.uint64(1))[:, None]


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty sorted hash set: leading zeros and mantissa bits per bucket.

    Buckets are equal ranges of hash values, so a bucket's minimum is the
    first value in its range.  A bucket that the set leaves empty takes the
    set's minimum under a hash function of its own.  Either way two sets
    agree on a bucket with a probability equal to their Jaccard similarity.
    """
    at = np.searchsorted(hashes, _EDGES)
    empty = np.diff(at, append=len(hashes)) == 0
    lowest = (hashes[np.minimum(at, len(hashes) - 1)] - _EDGES) << _ROOM
    if empty.any():
        lowest[empty] = ((hashes[None, :] ^ _FLIPS[empty]) * _FACTORS[empty]).min(axis=1)
    # frexp gives the position of the leading one; the top 53 bits hold it and the mantissa.
    _, length = np.frexp((lowest >> np.uint64(11)).astype(np.float64))
    zeros = (53 - length).astype(np.uint64)
    mantissa = (lowest << np.minimum(zeros + np.uint64(1), np.uint64(63))) >> np.uint64(64 - MANTISSA_BITS)
    return ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)


def estimated_jaccard(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Share of equal registers, less the share that unrelated sets of these sizes agree on by chance."""
    equal = (a == b).mean(axis=1)
    ratio = np.maximum(n_a, n_b) / np.minimum(n_a, n_b)
    chance = 0.169919487 * 2.0 ** -MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    return np.clip((equal - chance) / (1 - chance), 0, 1)


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``id``, set size, a 128-bit fingerprint of the set and its registers (null for an empty set)."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes, high, low, regs = [], [], [], []
            for s in shingle_sets(part.column(1), words):
                sizes.append(len(s))
                high.append(int(np.bitwise_xor.reduce(mix(s ^ np.uint64(0xA5A5A5A5)))) if len(s) else 0)
                low.append(int(np.sum(s, dtype=np.uint64)) if len(s) else 0)
                regs.append(registers(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(sizes, pa.int64()),
                pa.array(np.array(high, dtype=np.uint64).view(np.int64)),
                pa.array(np.array(low, dtype=np.uint64).view(np.int64)), pa.array(regs, pa.binary()),
            ], names=["id", "n_shingles", "high", "low", "registers"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        batches, "id bigint, n_shingles bigint, high bigint, low bigint, registers binary")


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``(a, b)`` with their estimate, without those estimated far below the threshold."""
    least = percent / 100 - ESTIMATE_MARGIN

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if not part.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(part.column(i).to_pylist()), dtype=np.uint16).reshape(-1, _REGISTERS)
                    for i in (2, 3))
            found = estimated_jaccard(a, b, *(part.column(i).to_numpy() for i in (4, 5)))
            out = pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found)],
                                             names=["a", "b", "estimate"])
            yield out.filter(pa.array(found >= least))

    sides = [classes.select(F.col("id").alias(k), F.col("registers").alias(f"registers_{k}"),
                            F.col("n_shingles").alias(f"n_{k}")) for k in ("a", "b")]
    joined = pairs.join(sides[0], "a").join(sides[1], "b")
    # Sets whose sizes alone rule out the threshold need no estimate.
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return joined.where(fits).select("a", "b", "registers_a", "registers_b", "n_a", "n_b").mapInArrow(
        batches, "a bigint, b bigint, estimate double")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least ``percent`` / 100."""
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keep = [_similar(a, b, percent) for a, b in zip(
                shingle_sets(part.column(2), words), shingle_sets(part.column(3), words))]
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = [texts.select(F.col("id").alias(k), F.col("text").alias(f"text_{k}")) for k in ("a", "b")]
    return (pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(batches, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns ``<id_col>``, ``n_shingles`` (set size), ``component_id`` (smallest
    id reachable over links) and ``kept`` (whether that is the document
    itself).  White space separates words and A-Z count as a-z.  A null, empty
    or blank text has an empty set and is linked with nothing; a text of fewer
    than ``words`` words has one shingle.  Ids must be unique and not null.
    Other columns are ignored.
    """
    sig = saved(signatures(docs, id_col, text_col, words), "signatures")
    classes = saved(sig.where("n_shingles > 0").groupBy("high", "low", "n_shingles", "registers")
                    .agg(F.min("id").alias("id")), "classes")

    band_keys = F.array(*[F.xxhash64(F.lit(i), F.expr(f"substring(registers, {2 * ROWS * i + 1}, {2 * ROWS})"))
                          for i in range(BANDS)])
    banded = classes.select("id", F.posexplode(band_keys).alias("band", "bucket"))
    hubs = banded.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = saved(banded.join(hubs.select("bucket", "hub"), "bucket"), "buckets")

    to_hub = members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    nearest = (_likely(to_hub, classes, percent).groupBy("b")
               .agg(F.max_by("a", F.struct("estimate", -F.col("a"))).alias("a")))
    nearest = saved(nearest, "candidates")
    wanted = members.select("id").distinct()
    texts = saved(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
                  .join(wanted, "id", "left_semi"), "texts")
    links = saved(_confirmed(nearest, texts, words, percent), "links")

    open_ = saved(_open_buckets(members, connected_components(links)), "buckets")
    links = links.unionByName(_across_components(open_, classes, texts, words, percent))

    groups = connected_components(links).withColumnRenamed("id", "class_id")
    of_class = classes.select("high", "low", "n_shingles", F.col("id").alias("class_id")).join(
        groups, "class_id", "left").select("high", "low", "n_shingles",
                                           F.coalesce("component_id", "class_id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return sig.drop("registers").join(of_class, ["high", "low", "n_shingles"], "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        (component == F.col("id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns."""
    copies = saved(near_duplicates(docs, id_col, text_col, words, percent).where("not kept").select(id_col), "copies")
    return docs.join(copies, id_col, "left_anti")


def _open_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one component, with their component."""
    placed = members.join(components, "id", "left").select(
        "bucket", "band", "id", F.coalesce("component_id", "id").alias("component"))
    several = (placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
               .where("x < y").select("bucket"))
    return placed.join(several, "bucket")


def _across_components(members: DataFrame, classes: DataFrame, texts: DataFrame, words: int,
                       percent: int) -> DataFrame:
    """Confirmed links between members of a bucket that lie in different components."""
    keys = ["bucket", "low", "high"]
    least = percent / 100 - ESTIMATE_MARGIN

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(parts, keys):
            side, band, component, size = (table.column(c).to_numpy() for c in (
                "side", "band", "component", "n_shingles"))
            regs = np.frombuffer(b"".join(table.column("registers").to_pylist()), dtype=np.uint16).reshape(
                -1, _REGISTERS)
            found = []
            for a, b in pairs_within(bounds, side):
                fits = (component[a] != component[b]) & (
                    100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
                for a, b in zip(*(np.array_split(x[fits], 1 + len(x) // 20_000) for x in (a, b))):
                    likely = estimated_jaccard(regs[a], regs[b], size[a], size[b]) >= least
                    a, b = a[likely], b[likely]
                    # A pair that shares several bands is compared in the first one.
                    same = (regs[a] == regs[b]).reshape(-1, BANDS, ROWS).all(axis=2)
                    here = same.argmax(axis=1) == band[a]
                    found.append(np.stack([a[here], b[here]], axis=1))
            pairs = np.concatenate(found) if found else np.zeros((0, 2), dtype=int)
            rows = np.unique(pairs)
            sets = dict(zip(rows.tolist(), shingle_sets(
                table.column("text").combine_chunks().take(pa.array(rows)), words)))
            joined = {}

            def root(x: int) -> int:
                while x in joined:
                    x = joined[x]
                return x

            links = []
            for a, b in pairs.tolist():
                x, y = root(int(component[a])), root(int(component[b]))
                if x != y and _similar(sets[a], sets[b], percent):
                    joined[max(x, y)] = min(x, y)
                    links.append((a, b))
            ids = table.column("id").to_numpy()[np.array(links, dtype=int).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(ids[:, 0]), pa.array(ids[:, 1])], names=["a", "b"])

    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    rows = (in_blocks(members, sizes, ["bucket"], block_rows=BLOCK_ROWS)
            .join(classes.select("id", "registers", "n_shingles"), "id").join(texts, "id"))
    return saved(rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a bigint, b bigint"), "links")
