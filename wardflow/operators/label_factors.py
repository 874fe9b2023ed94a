"""Multi-label text scores from low-rank factors of a label-by-term table.

The table says how much more often a term occurs with a label than chance
would have it.  Most labels have few examples, so their rows are mostly
noise.  Projecting every row onto the few directions that the whole table
shares lets rare labels borrow from common ones.  It also makes scoring cheap:
a text and a label meet as two short vectors instead of joining on terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import new_output_dir

WORD = r"(?U)[\p{L}\p{N}]+"
# Terms are counted by hash in so many slots; one more slot counts all texts.
TERM_SLOTS = 1 << 14
RANK = 64
# Expected joint counts far below this say little, whatever the observed count.
SHRINKAGE = 20.0
# Rounds of subspace iteration; the shared directions stand out clearly from the rest.
ROUNDS = 6
# Labels whose factors go to the tasks at once: 5 MB at rank 64.
LABEL_BLOCK = 10_000
_TEXTS_AT_ONCE = 64


def with_term_slots(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``slots``, the distinct slots of a text's lower-cased words; none for a null text."""
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(WORD), F.lit(0))
    slot = F.transform(F.array_distinct(words), lambda w: F.pmod(F.xxhash64(w), F.lit(TERM_SLOTS)).cast("int"))
    return rows.withColumn("slots", F.array_distinct(slot))


def label_terms(train: DataFrame, labels_col: str) -> DataFrame:
    """``label``, ``n``, its texts, and ``slots`` and ``counts``, how many of them hold each term.

    A row has at most one entry for each slot, however common its label is.
    """
    every = F.array_append("slots", F.lit(TERM_SLOTS))
    label = F.explode(F.array_distinct(F.split(labels_col, ",")))
    counts = (train.select(every.alias("slots"), label.alias("label")).where(F.col("label") != "")
              .select("label", F.explode("slots").alias("slot")).groupBy("label", "slot").agg(F.count(F.lit(1)).alias("n")))
    term = F.when(F.col("slot") < TERM_SLOTS, F.struct("slot", "n"))
    terms = counts.groupBy("label").agg(F.max(F.when(F.col("slot") == TERM_SLOTS, F.col("n"))).alias("n"),
                                        F.collect_list(term).alias("terms"))
    return terms.select("label", "n", F.col("terms.slot").alias("slots"), F.col("terms.n").alias("counts"))


def _surprise(n: int, slots: list[int], counts: list[int], shares: np.ndarray) -> np.ndarray:
    """How far a label's count of each term lies from chance, in about standard deviations."""
    expected = n * shares
    found = -expected
    found[np.asarray(slots, dtype=np.int64)] += counts
    return found / np.sqrt(expected + SHRINKAGE)


def shared_directions(labels: DataFrame, shares: np.ndarray, rank: int = RANK, rounds: int = ROUNDS) -> np.ndarray:
    """Orthonormal columns that span about the top ``rank`` right singular vectors of the label-by-term table.

    Every round multiplies the directions by the table and its transpose.
    Tasks add up their own labels, so what moves has the size of the result.
    """
    directions = np.linalg.qr(np.random.default_rng(17).standard_normal((TERM_SLOTS, rank)))[0]
    rows = labels.rdd
    for _ in range(rounds):
        def product(part: Iterator, directions: np.ndarray = directions) -> Iterator[np.ndarray]:
            total = np.zeros_like(directions)
            for r in part:
                row = _surprise(r.n, r.slots, r.counts, shares)
                total += np.outer(row, row @ directions)
            yield total

        directions = np.linalg.qr(rows.mapPartitions(product).treeReduce(np.add))[0]
    return directions


def train_label_factors(rows: DataFrame, labels_col: str = "short_codes", rank: int = RANK,
                        model_path: str | None = None) -> DataFrame:
    """Fit on split ``train``; per ``test`` example and train label: ``(id, label, y, score, pred)``.

    ``labels_col`` holds comma-joined labels.  A score is the label's share
    among the training texts, as log odds, moved by the number of standard
    deviations that the text lies above an average one on the label's terms.
    Examples are taken once for each id.  Without training labels there are no
    rows.

    With ``model_path``, the factors are written there: ``labels`` and ``terms``.
    """
    spark = rows.sparkSession
    train = with_term_slots(rows.where(F.col("split") == "train").dropDuplicates(["id"]))
    path = model_path or new_output_dir(spark, "label-factors")
    label_terms(train, labels_col).write.parquet(f"{path}/label_terms")
    labels = spark.read.parquet(f"{path}/label_terms")
    # At most one row for each slot.
    found = train.select(F.explode(F.array_append("slots", F.lit(TERM_SLOTS))).alias("slot")).groupBy("slot").count().toPandas()
    counts = np.zeros(TERM_SLOTS + 1)
    counts[found["slot"]] = found["count"]
    n_texts = max(counts[-1], 1.0)
    shares = counts[:-1] / n_texts
    directions = shared_directions(labels, shares, rank)
    spread = directions.T @ (directions * (shares * (1 - shares))[:, None])

    def factors(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            own = [_surprise(*r, shares) @ directions for r in part[["n", "slots", "counts"]].itertuples(index=False)]
            # In units of what the score of a random text varies by.
            own = [f / np.sqrt(max(f @ spread @ f, 1e-12)) for f in own]
            yield pd.DataFrame({"label": part["label"], "prior": np.log((part["n"] + 0.5) / (n_texts - part["n"] + 0.5)),
                                "factor": own})

    labels.mapInPandas(factors, "label string, prior double, factor array<double>").write.parquet(f"{path}/labels")
    terms = pa.table({"slot": np.arange(TERM_SLOTS), "share": shares, "factor": pa.array(list(directions))})
    spark.createDataFrame(terms).write.parquet(f"{path}/terms")
    fitted = spark.read.parquet(f"{path}/labels")
    test = with_term_slots(rows.where(F.col("split") == "test").dropDuplicates(["id"])).select(
        "id", "slots", F.split(F.coalesce(labels_col, F.lit("")), ",").alias("codes"))
    blocks = fitted.count() // LABEL_BLOCK + 1
    average = shares @ directions
    scored = None
    for i in range(blocks):
        block = fitted.where(F.pmod(F.xxhash64("label"), F.lit(blocks)) == i).toPandas()
        part = test.mapInPandas(_scorer(block, directions, average),
                                f"id {rows.schema['id'].dataType.simpleString()}, label string, y int, score double")
        scored = part if scored is None else scored.unionByName(part)
    return scored.withColumn("pred", (F.col("score") >= 0.5).cast("int"))


def _scorer(labels: pd.DataFrame, directions: np.ndarray, average: np.ndarray):
    names, prior = labels["label"].to_numpy(), labels["prior"].to_numpy()
    factors = np.stack(labels["factor"].to_list()) if len(labels) else np.zeros((0, len(average)))

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in parts:
            for at in range(0, len(whole) if len(names) else 0, _TEXTS_AT_ONCE):
                part = whole.iloc[at: at + _TEXTS_AT_ONCE]
                texts = np.stack([directions[np.asarray(s, dtype=np.int64)].sum(axis=0) - average for s in part["slots"]])
                odds = texts @ factors.T + prior
                yield pd.DataFrame({
                    "id": part["id"].repeat(len(names)).to_numpy(), "label": np.tile(names, len(part)),
                    "y": np.concatenate([np.isin(names, list(codes)) for codes in part["codes"]]).astype(int),
                    "score": (1 / (1 + np.exp(-np.clip(odds, -500, 500)))).ravel()})

    return score
