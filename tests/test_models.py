"""Models beat a constant scorer on held-out rows of made-up texts with a planted signal."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from wardflow.operators import metrics as mt
from wardflow.operators import models as md
from wardflow.operators.label_factors import train_label_factors


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up notes for the test: class 1 mentions sepsis, class 0 a fracture, both with filler words.
    rng = random.Random(3)
    filler = ["patient", "admitted", "history", "pain", "stable", "denies", "noted"]
    out = []
    for i in range(240):
        y = int(rng.random() < 0.4)
        words = [rng.choice(filler) for _ in range(12)] + (["sepsis", "fever"] if y else ["fracture", "fall"])
        rng.shuffle(words)
        codes = ("038,995" if y else "820") + (",401" if i % 2 else "")
        out.append((i, " ".join(words), y, codes, ["train", "val", "test"][i % 3]))
    return spark.createDataFrame(out, "id long, text string, flag int, short_codes string, split string")


def test_classifier_held_out_auroc(spark, rows, tmp_path):
    preds, _ = md.train_classifier(rows, "flag", 2, str(tmp_path / "model"))
    assert preds.groupBy("id").count().where("count != 2").count() == 0
    auc = mt.binary_auroc(preds.select(F.lit("mp").alias("task"), F.col("id").alias("example_id"), "label", "y",
                                       "score", "pred")).first()["auroc"]
    assert auc > 0.9


def test_multilabel_held_out_auroc(spark, rows):
    preds = train_label_factors(rows)
    assert preds.select("label").distinct().count() == 4
    per = mt.multilabel_auroc_per_label(preds.select(F.lit("dia").alias("task"), F.col("id").alias("example_id"),
                                                     "label", "y", "score", "pred")).collect()
    by = {r["label"]: r["auroc"] for r in per}
    assert by["038"] > 0.9 and by["820"] > 0.9


def test_search_marks_one_best(spark, rows, tmp_path):
    res = md.tune_classifier(rows, "flag", n_settings=3, seed=1, model_path=str(tmp_path / "best")).collect()
    assert len(res) == 3 and sum(r["best"] for r in res) == 1
    best = max(res, key=lambda r: (r["val_auroc"], -r["trial"]))
    assert best["best"]


def test_search_reads_each_text_once(spark, rows, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    path = str(tmp_path / "best")
    res = md.tune_classifier(rows.withColumn("text", counted("text")), "flag", n_settings=2, seed=1, model_path=path)
    best = res.where("best").first()
    assert read.value == 160  # the rows of train and val
    # The saved model is the best setting, fitted on the training rows.
    val = md.score_text_classifier(PipelineModel.load(path), rows.where("split = 'val'"), "flag", 2)
    assert md.validation_auroc(val, 2) == pytest.approx(best["val_auroc"], abs=1e-3)


def test_multilabel_without_words_or_labels(spark):
    rows = spark.createDataFrame([(1, "a b", "401", "train"), (2, None, None, "test"), (3, "b", "401", "test")],
                                 "id long, text string, short_codes string, split string")
    # With one training text every label has the same odds, whatever the text.
    found = sorted(tuple(r) for r in train_label_factors(rows).collect())
    assert found == [(2, "401", 0, 0.75, 1), (3, "401", 1, 0.75, 1)]
    assert train_label_factors(rows.where("split = 'test'")).count() == 0
