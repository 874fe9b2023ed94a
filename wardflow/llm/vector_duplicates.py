"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Two close vectors have close values under most random projections.  Each
vector is the centre of a window on every projection, and a pair is verified
by its cosine only if enough windows contain the other vector.  Pairs are
looked for in cells: sorted intervals of a few projections at once, in several
independent tables, so the work does not grow with the square of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.blocks import in_blocks, pairs_within, whole_groups
from wardflow.llm.components import connected_components
from wardflow.llm.storage import saved

MIN_COSINE = 0.95
# A pair of cosine 0.95 shares a cell in some table with probability 0.98, one of 0.98 with 0.9999.
TABLES = 24
CELL_PROJECTIONS = 14
CELL_WIDTH = 2.0
COUNTED_PROJECTIONS = 32
WINDOW = 0.6
COUNT_RECALL = 0.9999
_TABLE_BITS = TABLES.bit_length()


def needed_collisions(min_cosine: float = MIN_COSINE, recall: float = COUNT_RECALL) -> int:
    """The largest count that a pair at the threshold reaches with this probability."""
    spread = math.sqrt(2 - 2 * min_cosine)
    p = math.erf(WINDOW / spread / math.sqrt(2))
    n, tail = COUNTED_PROJECTIONS, 0.0
    for k in range(n, -1, -1):
        tail += math.comb(n, k) * p ** k * (1 - p) ** (n - k)
        if tail >= recall:
            return k
    return 0


@lru_cache(4)
def _projections(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(size)
    cells = rng.standard_normal((size, TABLES * CELL_PROJECTIONS))
    shifts = rng.uniform(0, CELL_WIDTH, TABLES * CELL_PROJECTIONS)
    counted = rng.standard_normal((size, COUNTED_PROJECTIONS))
    return cells, shifts, counted, rng.integers(1, 1 << 62, (TABLES, CELL_PROJECTIONS)) | 1


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cells(unit: np.ndarray) -> np.ndarray:
    """One cell number per row and table."""
    directions, shifts, _, factors = _projections(unit.shape[1])
    at = np.floor((unit @ directions + shifts) / CELL_WIDTH).astype(np.int64)
    mixed = (at.reshape(-1, TABLES, CELL_PROJECTIONS) * factors).sum(axis=2)
    # The lowest bits name the table.
    return mixed << _TABLE_BITS | np.arange(TABLES)


def _matrix(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of equal length of a list column, as ``(row numbers, matrix)``."""
    sizes = np.asarray(column.value_lengths())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield rows, values[starts[rows][:, None] + np.arange(size)]


def _with_cells(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        ids = part.column(0).to_numpy()
        for rows, vectors in _matrix(part.column(1)):
            keys = cells(_unit(vectors))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(ids[rows], TABLES)), pa.array(keys.ravel()),
                pa.array(np.full(keys.size, vectors.shape[1], dtype=np.int32))], names=["id", "cell", "size"])


def _compare(table: pa.Table, bounds: np.ndarray, min_cosine: float) -> pa.RecordBatch:
    """Links within whole groups: per vector the copies it is linked to, and a representative to join."""
    ids, weights, side, cell = (table.column(c).to_numpy() for c in ("id", "weight", "side", "cell"))
    links, root = np.zeros(len(ids), dtype=np.int64), ids.copy()
    for rows, vectors in _matrix(table.column("vector").combine_chunks()):
        unit = _unit(vectors)
        values = (unit @ _projections(unit.shape[1])[2]).astype(np.float32)
        own, found = None, []
        for a, b in pairs_within(np.unique(np.searchsorted(rows, bounds)), side[rows]):
            near = (np.abs(values[a] - values[b]) <= WINDOW).sum(axis=1) >= needed_collisions(min_cosine)
            a, b = a[near], b[near]
            linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
            a, b = a[linked], b[linked]
            if not len(a):
                continue
            own = cells(unit) if own is None else own
            # A pair that already met in an earlier table was counted there.
            earlier = np.arange(TABLES) < (cell[rows[a]] & (1 << _TABLE_BITS) - 1)[:, None]
            new = ~((own[a] == own[b]) & earlier).any(axis=1)
            a, b = rows[a[new]], rows[b[new]]
            np.add.at(links, a, weights[b])
            np.add.at(links, b, weights[a])
            found.append((a, b))
        before = None
        while found and (before is None or (before != root).any()):
            before = root.copy()
            for a, b in found:
                np.minimum.at(root, a, root[b])
                np.minimum.at(root, b, root[a])
    any_ = links > 0
    return pa.RecordBatch.from_arrays([pa.array(x[any_]) for x in (ids, links, root)], names=["id", "links", "root"])


def vector_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group them.

    Returns ``<id_col>``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is the vector itself).  Vectors that are null, empty or zero, or hold null
    or non-finite numbers, are linked with nothing; vectors of different lengths
    are never linked.  Equal vectors are compared once, so their pairs are counted, not listed.
    Ids must be unique and not null.
    """
    e = F.col("vector")
    usable = (e.isNotNull() & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
              & F.exists(e, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).select(
        "id", "vector", F.coalesce(usable, F.lit(False)).alias("usable"),
        F.xxhash64(F.lit(1), "vector").alias("first_hash"), F.xxhash64(F.lit(2), "vector").alias("second_hash"))
    hashes = ["first_hash", "second_hash"]
    named = rows.where("usable").groupBy(*hashes).agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    named = saved(named, "vector-classes")
    classes = saved(named.join(rows.select("id", "vector"), "id").select("id", "weight", "vector"), "vector-classes")

    placed = saved(classes.select("id", "vector").mapInArrow(_with_cells, "id bigint, cell bigint, size int"), "cells")
    shared = placed.groupBy("cell", "size").agg(F.count("*").alias("n")).where("n > 1")
    keys = ["cell", "size", "low", "high"]

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(parts, keys):
            yield _compare(table, bounds, min_cosine)

    members = in_blocks(placed, shared, ["cell", "size"]).join(classes, "id")
    links = saved(members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        compare, "id bigint, links bigint, root bigint"), "vector-links")

    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("id", "root"), "id", "root")
    found = (named.join(counts, "id", "left").join(groups, "id", "left")
             .select(*hashes, (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    joined = rows.where("usable").select("id", *hashes).join(found, hashes).select("id", "n_links", "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("bigint"), "id")
    return joined.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                      (F.col("id") == F.col("component_id")).alias("kept"))
