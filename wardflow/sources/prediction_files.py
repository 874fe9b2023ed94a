"""Exports of scored predictions and metric bundles.

Metrics are saved as ``(dataset, metric, value)`` rows, one Parquet folder
per run.  Probability vectors are written as text, one line of
space-separated probabilities per example, in one folder per task
(``task=<name>``), so a task's file set can be read on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_metrics(bundle: DataFrame, path: str, dataset_col: str = "task") -> str:
    """Save a metric bundle ``(task, metric, value)`` as ``(dataset, metric, value)`` rows."""
    (bundle.select(F.col(dataset_col).alias("dataset"), "metric", F.col("value").cast("double").alias("value"))
     .write.mode("errorifexists").parquet(path))
    return path


def probability_line(probs: str = "probs") -> F.Column:
    """Space-separated probabilities of one example; a missing one is written as ``nan``."""
    as_text = F.transform(probs, lambda p: F.coalesce(p.cast("string"), F.lit("nan")))
    return F.array_join(as_text, " ")


def write_probability_lines(vectors: DataFrame, path: str) -> str:
    """Write one line per example under ``path/task=<task>``, examples in id order."""
    (vectors.repartitionByRange("task", "example_id")
     .sortWithinPartitions("task", "example_id")
     .select("task", probability_line().alias("value"))
     .write.mode("errorifexists").partitionBy("task").text(path))
    return path
