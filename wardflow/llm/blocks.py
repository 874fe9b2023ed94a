"""Compare the rows of each group with each other in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a group that one task compares at once; larger groups are compared in pairs of blocks.
BLOCK_ROWS = 1024
_PAIRS_AT_ONCE = 100_000


def in_blocks(rows: DataFrame, sizes: DataFrame, keys: Sequence[str], id_col: str = "id",
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Send each row to every comparison of two blocks that its own block takes part in.

    ``sizes`` has ``keys`` and the group's row count ``n``; groups missing there drop out.
    Adds ``low`` and ``high``, the two blocks, and ``side``, which tells them apart (0 if they are the same).
    """
    sizes = sizes.select(*keys, F.ceil(F.col("n") / block_rows).cast("int").alias("_blocks"))
    block, other = F.col("_block"), F.col("_other")
    return (rows.join(sizes, list(keys))
            .withColumn("_block", F.pmod(F.xxhash64(id_col, F.lit(3)), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumns({"low": F.least(block, other), "high": F.greatest(block, other),
                          "side": F.when(block == other, 0).when(block < other, 1).otherwise(2)})
            .drop("_blocks", "_block", "_other"))


def whole_groups(parts: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups and the bounds between them, from batches sorted by integer ``keys``."""
    waiting: list[pa.RecordBatch] = []

    def table(done: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        whole = pa.Table.from_batches(done).combine_chunks()
        values = np.stack([whole.column(k).to_numpy() for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        return whole, np.concatenate([[0], cuts, [len(whole)]])

    for part in parts:
        if not part.num_rows:
            continue
        values = np.stack([part.column(k).to_numpy() for k in keys])
        other = np.flatnonzero((values != values[:, -1:]).any(axis=0))
        done = int(other[-1]) + 1 if len(other) else 0
        ended = bool(waiting) and any(waiting[-1].column(k)[-1] != part.column(k)[0] for k in keys)
        if done or ended:
            yield table([*waiting, part.slice(0, done)])
            waiting = []
        waiting.append(part.slice(done))
    if waiting:
        yield table(waiting)


def pairs_within(bounds: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of rows to compare, group by group, in runs of bounded length."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    first = np.arange(len(ends))
    partners = ends - first - 1
    total = np.cumsum(partners)
    at = 0
    while at < len(first):
        stop = max(int(np.searchsorted(total, (total[at - 1] if at else 0) + _PAIRS_AT_ONCE, side="right")), at + 1)
        n = partners[at:stop]
        a = np.repeat(first[at:stop], n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        # In a comparison of two blocks, pairs inside one of them belong to another comparison.
        apart = (side[a] != side[b]) | (side[a] == 0)
        yield a[apart], b[apart]
        at = stop
