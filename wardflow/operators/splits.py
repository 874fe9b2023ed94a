"""Train/validation/test assignment and reproducible permutations.

Exact ranks over a whole table would need a window without partitions, which
runs in one task.  ``hash_rank`` instead buckets rows by the top bits of a
seeded hash, ranks inside each bucket in parallel and adds the running count
of the buckets before it, taken from a small per-bucket count table.  The
result is the same permutation whatever the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.random import seeded_hash
from wardflow.session import work_root

DEFAULT_SEED = 123
RANK_BUCKET_BITS = 12


def hash_rank(df: DataFrame, seed: int, key_cols: Sequence[str], partition_cols: Sequence[str] = (),
              bucket_bits: int = RANK_BUCKET_BITS) -> DataFrame:
    """Add ``rank`` (1-based position in a seeded permutation) and ``total``.

    Rows are permuted within each value of ``partition_cols`` (a handful of
    values, such as the split) by ``seeded_hash(seed, key_cols)``, ties
    broken by the keys.  The count table has at most
    ``|partition values| * 2**bucket_bits`` rows and is broadcast.
    """
    parts = list(partition_cols)
    keys = list(key_cols)
    h = seeded_hash(seed, *keys)
    shift = 63 - bucket_bits
    hashed = df.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), shift).cast("int"))
    counts = hashed.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parts)
    counts = counts.select(*parts, "_bucket",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(whole).alias("total"))
    inner = Window.partitionBy(*parts, "_bucket").orderBy("_h", *keys)
    ranked = hashed.withColumn("_rn", F.row_number().over(inner))
    return (ranked.join(F.broadcast(counts), [*parts, "_bucket"])
            .withColumn("rank", (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_h", "_bucket", "_rn", "_offset"))


def split_by_patient_lists(rows: DataFrame, patient_splits: DataFrame) -> DataFrame:
    """Attach each distinct split listed for the row's patient; unlisted patients drop out.

    The list is deduplicated first, so a patient listed twice in a split gives
    one row.  A patient holding many stays is a skewed join key; adaptive
    execution splits that partition of the large side.
    """
    lists = patient_splits.select("subject_id", "split").distinct()
    return rows.join(lists, "subject_id")


def split_by_patient(records: DataFrame, seed: int = DEFAULT_SEED, fractions: tuple[float, float] = (0.7, 0.8),
                     patient_col: str = "patient", group_cols: Sequence[str] = ()) -> DataFrame:
    """Cut distinct patients by a seeded permutation into train, val and test.

    With ``n`` patients the first ``floor(0.7 n)`` are train and the next up to
    ``floor(0.8 n)`` val; each row gets its patient's split.
    """
    keys = [*group_cols, patient_col]
    patients = hash_rank(records.select(*keys).distinct(), seed, keys)
    train_end = F.floor(F.col("total") * F.lit(fractions[0]))
    val_end = F.floor(F.col("total") * F.lit(fractions[1]))
    split = (F.when(F.col("rank") <= train_end, "train").when(F.col("rank") <= val_end, "val")
             .otherwise("test"))
    return records.join(patients.select(*keys, split.alias("split")), keys)


def holdout_split(docs: DataFrame, id_cols: Sequence[str] | str = "doc_id", fraction: float = 0.15,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``ceil(n * fraction)`` rows get split ``val`` by a seeded permutation, the rest ``train``."""
    ids = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    ranked = hash_rank(docs, seed, ids)
    n_val = F.ceil(F.col("total").cast("double") * F.lit(float(fraction)) - F.lit(1e-9))
    return (ranked.withColumn("split", F.when(F.col("rank") <= n_val, "val").otherwise("train"))
            .drop("rank", "total"))


def seeded_shuffle(rows: DataFrame, seed: int = DEFAULT_SEED, key_cols: Sequence[str] = ("id",),
                   partition_cols: Sequence[str] = ("split",)) -> DataFrame:
    """Add ``ordinal`` 1..n within each partition value: a reproducible permutation."""
    return (hash_rank(rows, seed, key_cols, partition_cols)
            .withColumnRenamed("rank", "ordinal").drop("total"))


def ceil_fraction(n: int, fraction: float) -> int:
    """``ceil(n * fraction)`` as the holdout uses it (for callers and tests)."""
    return math.ceil(n * fraction - 1e-9)


def global_rank(df: DataFrame, order: Sequence, rank_col: str = "rank") -> DataFrame:
    """Add the exact 1-based position of each row in the global ``order``.

    The table is sorted with range partitioning (spread over many tasks),
    cut from its lineage with a reliable checkpoint, and each row's rank is
    its partition's offset (from a per-partition count table, one row per
    partition) plus its place inside the partition.  No step ranks the whole
    table in one task.  Ties in ``order`` must be broken by its last column.
    """
    sorted_ = df.sort(*order).withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    work_root(df.sparkSession)
    fixed = sorted_.checkpoint(eager=True)
    parts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (fixed.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_mid", "_first", "_off"))
