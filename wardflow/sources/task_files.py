"""Task datasets as quoted CSV (one folder per split) and one-line label vocabularies.

CSV is the exchange format of the training side.  Writes are lossless: every
field quoted, inner quotes doubled, no white-space trimming, newlines kept
inside quoted fields.  ``write_task_splits`` writes one folder that must be new.
``replace_task_splits`` keeps a dataset under a fixed path across runs: each run
writes a version of its own and then publishes it in one step, so readers see
the previous dataset or the new one, never a mix.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.random import seeded_hash
from wardflow.operators.splits import DEFAULT_SEED

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def shuffled_for_writing(rows: DataFrame, seed: int = DEFAULT_SEED, key: str = "id") -> DataFrame:
    """Rows sorted by split and a seeded permutation within the split.

    The global sort range-partitions the data, so a split spans many tasks
    and its part files, read in name order, give the shuffled order.
    """
    return rows.orderBy("split", seeded_hash(seed, key), key)


def write_task_splits(rows: DataFrame, path: str, columns: Sequence[str], seed: int = DEFAULT_SEED,
                      key: str = "id") -> str:
    """Write ``columns`` of ``rows`` as quoted CSV under ``path/split=<name>``.

    Column names are lower-cased. Returns ``path``.
    """
    cols = [F.col(c).alias(c.lower()) for c in columns]
    (shuffled_for_writing(rows, seed, key)
     .select(*cols, "split")
     .write.mode("errorifexists").options(**CSV_OPTIONS)
     .partitionBy("split").csv(path))
    return path


# Reading keeps a quoted empty field as the empty string: the parser hands an
# unquoted empty field over as ``nullValue``, so that is a marker no field holds.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000null\u0000", "emptyValue": ""}


def read_task_splits(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read folders written by ``write_task_splits``; ``split`` comes from the folder name."""
    full = T.StructType(list(schema.fields) + [T.StructField("split", T.StringType())])
    return spark.read.options(**CSV_READ_OPTIONS).schema(full).csv(path)


def replace_task_splits(rows: DataFrame, root: str, columns: Sequence[str], seed: int = DEFAULT_SEED,
                        key: str = "id") -> str:
    """Make ``rows`` the current version of the dataset under ``root``; returns the version's folder.

    Versions are named by the time of writing.  A version counts once its name
    stands under ``root/published``, which one committed file adds; a run that
    fails before that changes nothing for readers, and of several runs the one
    that started last counts.  Earlier versions stay until their owner deletes
    them, so whoever still reads one is not disturbed.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = write_task_splits(rows, f"{root}/versions/{version}", columns, seed, key)
    name = rows.sparkSession.range(1).select(F.lit(version).alias("value"))
    name.coalesce(1).write.mode("append").text(f"{root}/published")
    return path


def read_current_task_splits(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read the version of the dataset under ``root`` that was published last."""
    version = spark.read.text(f"{root}/published").agg(F.max("value")).first()[0]
    return read_task_splits(spark, f"{root}/versions/{version}", schema)


def vocabulary_line(labels: DataFrame, label_col: str, order_col: str) -> DataFrame:
    """One row whose ``line`` joins the labels by single spaces in ``order_col`` order.

    A vocabulary is bounded by its label space, so one row holds it.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(label_col).alias("v"))))
    return labels.agg(F.coalesce(F.array_join(F.transform(entries, lambda e: e["v"]), " "), F.lit(""))
                      .alias("line"))


def write_vocabulary(line: DataFrame, path: str) -> str:
    """Write the one-line vocabulary as a single text file under ``path``."""
    line.coalesce(1).write.mode("errorifexists").text(path)
    return path
