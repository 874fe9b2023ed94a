"""Document quality scores from boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from wardflow.llm.shingles import text_blocks, word_hashes

# Labelled documents the trees are fitted on, at most.
TRAINING_ROWS = 40_000
ACCEPT_SCORE = 0.5

_BYTES = np.arange(256)
_CLASSES = [
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57),
    (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)), _BYTES >= 128, np.isin(_BYTES, list(b".,;:'\"()-")),
    np.isin(_BYTES, list(b"!?")), np.isin(_BYTES, list(b"#$%&*+=@^~_<>[]{}\\/")), _BYTES == ord("|"),
]
FEATURES = ["log_bytes", "upper", "lower", "digits", "space", "non_ascii", "marks", "shouts", "symbols", "bars",
            "log_words", "word_bytes", "distinct_words", "top_word", "repeated_neighbours", "distinct_pairs",
            "log_lines", "line_words"]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text: sizes, shares of byte classes and repetition of words."""
    out = np.zeros((len(texts), len(FEATURES)))
    for first, end, starts, data in text_blocks(texts):
        rows, sizes = out[first:end], np.diff(starts)
        length = np.maximum(sizes, 1)
        rows[:, 0] = np.log1p(sizes)
        filled = sizes > 0
        if filled.any():
            at = starts[:-1][filled]
            for i, table in enumerate(_CLASSES):
                rows[filled, 1 + i] = np.add.reduceat(table[data], at, dtype=np.int64) / length[filled]
            lines = 1 + np.add.reduceat(data == 10, at, dtype=np.int64)
            rows[filled, 16] = np.log(lines)
        bounds, words = word_hashes(starts, data)
        counts = np.diff(bounds)
        rows[:, 10] = np.log1p(counts)
        rows[:, 11] = sizes / np.maximum(counts, 1)
        rows[filled, 17] = counts[filled] / np.exp(rows[filled, 16])
        for row, a, b in zip(rows, bounds[:-1].tolist(), bounds[1:].tolist()):
            if b > a:
                own = words[a:b]
                _, n = np.unique(own, return_counts=True)
                row[12], row[13] = len(n) / (b - a), n.max() / (b - a)
            if b > a + 1:
                row[14] = np.count_nonzero(own[1:] == own[:-1]) / (b - a - 1)
                row[15] = len(np.unique(own[1:] * np.uint64(3) + own[:-1])) / (b - a - 1)
    return out


def _statistics(parts):
    for part in parts:
        rows = text_statistics(part.column(0))
        values = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())
        yield pa.RecordBatch.from_arrays([values, part.column(1)], names=["x", "y"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit trees on the statistics of labelled texts.

    Only texts enter as inputs.  If more than ``max_rows`` documents have a
    label of 0 or 1, those with the smallest hash of their id are taken, so
    the sample that reaches the driver is bounded and reproducible.
    Null labels and labels of unknown documents are left out.  A document
    labelled several times has its most frequent label, 0 if both are equally
    frequent.
    """
    sample = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_y"))
              .where("_id is not null and _y in (0, 1)").groupBy("_id").agg(F.mode("_y", True).alias("_y"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    rows = (texts.join(F.broadcast(sample), "_id").select("text", "_y").mapInArrow(_statistics, "x array<double>, y double")
            .toArrow())
    x = np.array(rows.column("x").to_pylist(), dtype=float).reshape(-1, len(FEATURES))
    y = rows.column("y").to_numpy().astype(float)
    order = np.lexsort([y, *x.T])
    return fit_boosted_trees(x[order], y[order])


def quality_score(model: BoostedTrees, text: Column | str) -> Column:
    """Probability that a text is of good quality; null counts as the empty text."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_statistics(texts)))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document with a model that never saw a third of the labels.

    ``held_out`` marks ids whose CRC-32 (of the id as text) leaves 1 when
    divided by 3.  Their labels are not used for fitting, so they measure the
    accuracy.  Returns ``<id_col>``, ``held_out``, ``score`` and ``predicted``.
    Null, empty and very long texts are scored like any other.
    """
    held_out = F.crc32(F.col(id_col).cast("string")) % 3 == 1
    model = fit_quality(docs, labels.where(~held_out), id_col, text_col)
    scored = docs.select(id_col, held_out.alias("held_out"), quality_score(model, text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))


def accepted(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents scored as good, with all their columns."""
    model = fit_quality(docs, labels, id_col, text_col)
    return docs.where(quality_score(model, text_col) >= ACCEPT_SCORE)
