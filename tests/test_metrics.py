"""Exact metrics against brute force on built predictions with ties, copies and degenerate labels."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from conftest import duck_for, same_rows
from wardflow.operators import metrics as mt
from wardflow.sources.tables import SCHEMAS, load


def brute_auc(pos, neg):
    if not pos or not neg:
        return None
    s = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return s / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def preds(spark):
    rng = random.Random(5)
    rows = []
    for e in range(60):
        y = rng.random() < 0.3
        score = round(rng.random(), 1)
        rows.append(("mp", e, "1", int(y), score, int(score >= 0.5)))
    for e in range(40):
        t = rng.randrange(4)
        scores = [round(rng.random(), 1) for _ in range(4)]
        top = max(range(4), key=lambda k: scores[k])
        rows += [("los", e, str(k), int(k == t), scores[k], int(k == top)) for k in range(4)]
    for e in range(30):
        for lab in ("401", "250", "V45", "999"):
            y = 0 if lab == "999" else int(rng.random() < 0.4)
            s = round(rng.random(), 1)
            rows.append(("dia", e, lab, y, s, int(s >= 0.5)))
    rows += rows[:5]
    return spark.createDataFrame(rows, SCHEMAS["predictions"])


def test_binary_auroc_brute_force(spark, preds):
    rows = {(r["example_id"]): r for r in preds.where("task = 'mp'").collect()}.values()
    want = brute_auc([r["score"] for r in rows if r["y"] == 1], [r["score"] for r in rows if r["y"] == 0])
    got = mt.binary_auroc(preds).first()
    assert math.isclose(got["auroc"], want)


def test_multilabel_auroc_skips_one_class_labels(spark, preds):
    rows = {(r["example_id"], r["label"]): r for r in preds.where("task = 'dia'").collect()}.values()
    aucs, weights = [], []
    for lab in ("401", "250", "V45", "999"):
        pos = [r["score"] for r in rows if r["label"] == lab and r["y"] == 1]
        neg = [r["score"] for r in rows if r["label"] == lab and r["y"] == 0]
        a = brute_auc(pos, neg)
        if a is not None:
            aucs.append(a)
            weights.append(len(pos))
    got = mt.multilabel_auroc(preds).first()
    assert got["n_labels"] == 3
    assert math.isclose(got["macro"], sum(aucs) / len(aucs))
    assert math.isclose(got["weighted"], sum(a * w for a, w in zip(aucs, weights)) / sum(weights))


def test_multiclass_auroc_one_vs_one(spark, preds):
    rows = list({(r["example_id"], r["label"]): r for r in preds.where("task = 'los'").collect()}.values())
    truth = {r["example_id"]: r["label"] for r in rows if r["y"] == 1}
    score = {(r["example_id"], r["label"]): r["score"] for r in rows}
    classes = sorted(set(truth.values()))
    vals, ws = [], []
    for j, k in itertools.combinations(classes, 2):
        ej = [e for e, t in truth.items() if t == j]
        ek = [e for e, t in truth.items() if t == k]
        a = brute_auc([score[(e, j)] for e in ej], [score[(e, j)] for e in ek])
        b = brute_auc([score[(e, k)] for e in ek], [score[(e, k)] for e in ej])
        vals.append((a + b) / 2)
        ws.append(len(ej) + len(ek))
    got = mt.multiclass_auroc(preds).first()
    assert math.isclose(got["macro"], sum(vals) / len(vals))
    assert math.isclose(got["weighted"], sum(v * w for v, w in zip(vals, ws)) / sum(ws))


def test_bundle_agrees_with_single_metrics(spark, preds):
    bundle = {(r["task"], r["metric"]): r["value"] for r in mt.evaluate(preds).collect()}
    acc = {r["task"]: r["accuracy"] for r in mt.accuracy(preds).collect()}
    assert all(math.isclose(bundle[(t, "acc")], v) for t, v in acc.items())
    assert bundle[("dia", "mcc")] is None
    assert math.isclose(bundle[("mp", "roc_auc")], mt.binary_auroc(preds).first()["auroc"])
    assert ("mp", "roc_auc_weighted") not in bundle and ("los", "f1_0") not in bundle


@pytest.mark.parametrize("name,fn,sql", [
    ("accuracy", mt.accuracy, mt.ACCURACY_SQL), ("f1", mt.f1_scores, mt.F1_SCORES_SQL),
    ("mcc", mt.matthews_correlation, mt.MATTHEWS_CORRELATION_SQL), ("loss", mt.mean_loss, mt.MEAN_LOSS_SQL),
    ("weights", mt.class_weights, mt.CLASS_WEIGHTS_SQL), ("ml", mt.multilabel_auroc, mt.MULTILABEL_AUROC_SQL),
    ("cuts", mt.decision_thresholds, mt.DECISION_THRESHOLDS_SQL),
    ("mc", mt.multiclass_auroc, mt.MULTICLASS_AUROC_SQL), ("bin", mt.binary_auroc, mt.BINARY_AUROC_SQL)])
def test_metrics_match_sql(spark, sf001, name, fn, sql):
    got, want = same_rows(fn(load(spark, sf001, "predictions")), duck_for(sf001), sql)
    assert got == want and got


def test_clustered_scores_fill_many_buckets(spark):
    scores = spark.range(200_000).selectExpr("1 g", "if(id = 0, 1.0D, id / 1e9D) score", "cast(id % 3 = 0 as int) y")
    sizes = mt.with_quantile_bucket(scores, ["g"], "score").groupBy("_b").count().toPandas()["count"]
    assert sizes.sum() == 200_000 and sizes.max() < 10_000
    # The low scores rise with the id, and every third id is positive; the highest score is positive too.
    n_pos, n_neg = 66_667, 133_333
    below = sum(2 * k for k in range(1, n_pos)) + n_neg
    assert math.isclose(mt.auroc_by_group(scores, ["g"]).first()["auroc"], below / (n_pos * n_neg))


def test_probability_vectors_mark_missing_labels(spark):
    df = spark.createDataFrame([("dia", 1, "b", 1, 0.5, 1), ("dia", 1, "a", 0, 0.2, 0), ("dia", 1, "a", 0, 0.2, 0),
                                ("dia", 2, "b", 0, 0.1, 0), ("mp", 1, "1", 1, 0.9, 1)], SCHEMAS["predictions"])
    got = {(r["task"], r["example_id"]): (r["probs"], r["labels"]) for r in mt.probability_vectors(df).collect()}
    assert got == {("dia", 1): ([0.2, 0.5], [0, 1]), ("dia", 2): ([None, 0.1], [None, 0]), ("mp", 1): ([0.9], [1])}


def test_decision_threshold_example(spark):
    rows = [("mp", i, "1", y, s, 0) for i, (s, y) in enumerate([(0.9, 1), (0.6, 1), (0.6, 0), (0.2, 0)])]
    df = spark.createDataFrame([*rows, rows[0], ("dia", 1, "401", 0, 0.7, 1)], SCHEMAS["predictions"])
    got = {r["label"]: tuple(r)[2:] for r in mt.decision_thresholds(df).collect()}
    assert got["1"] == (2, 0.6, 2 / 3, 1.0, 0.8)
    assert got["401"] == (0, None, None, None, None)


def test_auroc_of_many_groups_equals_pair_counting(spark):
    rng = random.Random(4)
    # Groups of one row up to a third of all, many ties, and a group without a name.
    rows = [(g, rng.randint(0, 1), round(rng.random(), 1 if g == "c" else 3))
            for g, n in (("a", 1), ("b", 7), ("c", 400), (None, 90), ("e", 900)) for _ in range(n)]
    df = spark.createDataFrame(rows, "g string, y int, score double").repartition(5)
    for r in mt.auroc_by_group(df, ["g"]).collect():
        pos = [s for g, y, s in rows if g == r.g and y]
        neg = [s for g, y, s in rows if g == r.g and not y]
        wins = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
        assert (r.n_pos, r.n_neg) == (len(pos), len(neg))
        assert r.auroc is None if not pos or not neg else math.isclose(r.auroc, wins / (len(pos) * len(neg)))


def test_classification_report_by_hand(spark):
    # True classes 0 0 1 1 2, predicted 0 1 1 1 0.
    examples = [(0, 0), (0, 1), (1, 1), (1, 1), (2, 0)]
    rows = [("los", i, str(c), int(c == t), 0.5, int(c == p)) for i, (t, p) in enumerate(examples) for c in range(3)]
    df = spark.createDataFrame(rows + rows[:3], "task string, example_id long, label string, y int, score double, pred int")
    report = {r["class"]: tuple(round(r[c], 4) for c in ("precision", "recall", "f1", "support"))
              for r in mt.classification_report(df).collect()}
    assert report == {"0": (0.5, 0.5, 0.5, 2), "1": (0.6667, 1.0, 0.8, 2), "2": (0.0, 0.0, 0.0, 1),
                      "micro avg": (0.6, 0.6, 0.6, 5), "macro avg": (0.3889, 0.5, 0.4333, 5),
                      "weighted avg": (0.4667, 0.6, 0.52, 5)}


def test_regression_metrics_by_hand(spark):
    scores = [(0.1, 0), (0.4, 1), (0.4, 0), (0.9, 1)]
    rows = [("mp", i, "1", y, s, 0) for i, (s, y) in enumerate(scores)]
    df = spark.createDataFrame(rows, "task string, example_id long, label string, y int, score double, pred int")
    r = mt.regression_metrics(df).first()
    assert (r["n"], round(r["mse"], 6), round(r["r2"], 6)) == (4, 0.135, 0.46)
    # Deviations of the scores -0.35 -0.05 -0.05 0.45, of their mid-ranks -1.5 0 0 1.5, of the labels +-0.5.
    assert math.isclose(r["pearson"], 0.4 / math.sqrt(0.33))
    assert math.isclose(r["spearman"], 1.5 / math.sqrt(4.5))


def test_class_probabilities_by_hand(spark):
    rows = [("los", 1, str(c), 0, s, 0) for c, s in enumerate((0.0, math.log(2), math.log(5)))] + [
        ("mp", 1, "1", 0, math.log(3), 0), ("mp", 2, "1", 0, -800.0, 0), ("dia", 1, "401", 0, 1.0, 0)]
    df = spark.createDataFrame(rows, "task string, example_id long, label string, y int, score double, pred int")
    found = {(r["task"], r["example_id"]): [round(p, 9) for p in r["probs"]] for r in mt.class_probabilities(df).collect()}
    assert found == {("los", 1): [0.125, 0.25, 0.625], ("mp", 1): [0.75], ("mp", 2): [0.0]}


def test_label_subsets_by_hand(spark):
    cells = [("401", 1, 1, 0.9), ("401", 0, 0, 0.2), ("V45", 1, 1, 0.9), ("V458", 0, 1, 0.8), ("V458", 1, 0, 0.3),
             ("4019", 1, 0, 0.1)]
    rows = [("dia", i, label, y, s, p) for i, (label, y, p, s) in enumerate(cells)]
    df = spark.createDataFrame(rows, "task string, example_id long, label string, y int, score double, pred int")
    found = {(r["subset"], r["metric"]): r["value"] for r in mt.label_subset_metrics(df).collect()}
    # Three-digit codes are 401 and V458; the only risk factor here is 401.
    assert found == {("three_digit", "acc"): 0.5, ("three_digit", "f1_macro"): 0.5, ("three_digit", "f1_micro"): 0.5,
                     ("three_digit", "roc_auc"): 0.5, ("three_digit", "roc_auc_weighted"): 0.5,
                     ("risk_factor", "acc"): 1.0, ("risk_factor", "f1_macro"): 1.0, ("risk_factor", "f1_micro"): 1.0,
                     ("risk_factor", "roc_auc"): 1.0, ("risk_factor", "roc_auc_weighted"): 1.0}
