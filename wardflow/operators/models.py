"""Baseline models on the task datasets, trained and scored with Spark.

* ``train_classifier``: a hashed TF-IDF logistic regression with balanced
  class weights, the regularization picked on validation AUROC.
* ``train_pair_matcher``: logistic regression on word-overlap features of
  an admission chunk and a discharge chunk.
* ``tune_classifier``: a seeded random search over settings, with and
  without class balancing, scored by exact validation AUROC.

Multi-label scores are in ``label_factors``.

Predictions come out in the long form the metrics read:
``(id, label, y, score, pred)``.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from wardflow.operators import metrics as mt
from wardflow.operators import samples as sm

WORD = r"(?U)[\p{L}\p{N}]+"
NUM_FEATURES = 1 << 16
# Settings fitted side by side. Each keeps its own copy of the training vectors while it is fitted.
FITS_AT_ONCE = 3


def balanced_weights(rows: DataFrame, label_col: str) -> DataFrame:
    """``(label, weight)`` with ``n / (k * n_c)`` over the classes present in ``rows``.

    The window runs over the class count table, one row per class.
    """
    counts = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_c"))
    every = Window.partitionBy()
    return counts.select(label_col, (F.sum("n_c").over(every) / (F.count(F.lit(1)).over(every) * F.col("n_c")))
                         .alias("weight"))


def text_pipeline(reg_param: float = 0.01, elastic_net: float = 0.0, max_iter: int = 50,
                  num_features: int = NUM_FEATURES, weighted: bool = True, multinomial: bool = False) -> Pipeline:
    tok = RegexTokenizer(inputCol="text", outputCol="words", pattern=WORD, gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label_index", regParam=reg_param,
                            elasticNetParam=elastic_net, maxIter=max_iter,
                            family="multinomial" if multinomial else "binomial")
    if weighted:
        lr.setWeightCol("weight")
    return Pipeline(stages=[tok, tf, idf, lr])


def _prepared(rows: DataFrame, label_col: str, weights: DataFrame | None) -> DataFrame:
    carried = ["split"] if "split" in rows.columns else []
    df = rows.select("id", *carried, F.coalesce(F.col("text"), F.lit("")).alias("text"),
                     F.col(label_col).cast("double").alias("label_index"))
    if weights is not None:
        df = df.join(F.broadcast(weights.select(F.col(label_col).cast("double").alias("label_index"), "weight")),
                     "label_index")
    return df


def long_predictions(scored: DataFrame, n_classes: int) -> DataFrame:
    """One row per example and class from the probability vector: ``(id, label, y, score, pred)``."""
    probs = vector_to_array("probability")
    top = F.array_position(probs, F.array_max(probs)) - 1
    per = scored.select("id", "label_index", probs.alias("p"), top.alias("top"))
    out = per.select("id", "label_index", "top", F.posexplode("p").alias("k", "score"))
    is_binary = n_classes == 2
    pred = (F.when(F.col("k") == 1, F.col("score") >= 0.5).otherwise(F.col("score") > 0.5) if is_binary
            else F.col("k") == F.col("top"))
    return out.select("id", F.col("k").cast("string").alias("label"),
                      (F.col("label_index") == F.col("k")).cast("int").alias("y"),
                      "score", pred.cast("int").alias("pred"))


def fit_text_classifier(train: DataFrame, label_col: str, n_classes: int, reg_param: float,
                        elastic_net: float = 0.0, balanced: bool = True, max_iter: int = 50) -> PipelineModel:
    """The fitted pipeline. Words are counted once, for both the document frequencies and the model."""
    weights = balanced_weights(train, label_col) if balanced else None
    tok, tf, idf, lr = text_pipeline(reg_param, elastic_net, max_iter, weighted=balanced,
                                     multinomial=n_classes > 2).getStages()
    counts = tf.transform(tok.transform(_prepared(train, label_col, weights))).drop("text", "words").persist()
    try:
        fitted = Pipeline(stages=[idf, lr]).fit(counts)
    finally:
        counts.unpersist()
    return PipelineModel(stages=[tok, tf, *fitted.stages])


def score_text_classifier(model: PipelineModel, rows: DataFrame, label_col: str, n_classes: int) -> DataFrame:
    return long_predictions(model.transform(_prepared(rows, label_col, None)), n_classes)


def validation_auroc(preds: DataFrame, n_classes: int) -> float | None:
    """Exact AUROC of long predictions: binary on class ``1``, else one-vs-one macro."""
    p = preds.withColumnRenamed("id", "example_id")
    if n_classes == 2:
        r = mt.binary_auroc(p.withColumn("task", F.lit("mp")), "mp").collect()
        return r[0]["auroc"] if r else None
    r = mt.multiclass_auroc(p.withColumn("task", F.lit("los")), "los").collect()
    return r[0]["macro"] if r else None


def train_classifier(rows: DataFrame, label_col: str, n_classes: int, model_path: str,
                     reg_params: tuple[float, ...] = (0.01, 0.1)) -> tuple[DataFrame, PipelineModel]:
    """Fit on ``train`` with balanced weights for each ``reg_params`` value, keep the best on ``val``,
    save and reload it, and return its long predictions on ``test``."""
    train = rows.where(F.col("split") == "train")
    val = rows.where(F.col("split") == "val")
    best, best_auc = None, -1.0
    for reg in reg_params:
        model = fit_text_classifier(train, label_col, n_classes, reg)
        auc = validation_auroc(score_text_classifier(model, val, label_col, n_classes), n_classes)
        if auc is not None and auc > best_auc or best is None:
            best, best_auc = model, (auc if auc is not None else -1.0)
    best.write().save(model_path)
    reloaded = PipelineModel.load(model_path)
    test = rows.where(F.col("split") == "test")
    return score_text_classifier(reloaded, test, label_col, n_classes), reloaded


def sample_settings(n: int, seed: int) -> list[dict]:
    """``n`` reproducible settings: regularization (log-uniform), elastic net mix, iterations, balancing."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        out.append({"reg_param": round(10 ** rng.uniform(-4, 0), 6), "elastic_net": round(rng.uniform(0, 1), 3),
                    "max_iter": rng.choice([25, 50, 100]), "balanced": i % 2 == 0 if n > 1 else True})
    return out


def validation_aurocs(models: Sequence[LogisticRegressionModel], val: DataFrame) -> list[float | None]:
    """Exact AUROC of each binary model on ``val``, from one scoring pass and one sort for all models."""
    scored = val
    for i, model in enumerate(models):
        view = model.copy().setRawPredictionCol("").setPredictionCol("").setProbabilityCol(f"p_{i}")
        scored = view.transform(scored)
    scores = F.array(*[vector_to_array(f"p_{i}")[1] for i in range(len(models))])
    once = scored.select("id", (F.col("label_index") == 1).cast("int").alias("y"), scores.alias("scores")) \
        .dropDuplicates(["id"])
    found = mt.auroc_by_group(once.select("y", F.posexplode("scores").alias("model", "score")), ["model"]).collect()
    by_model = {r["model"]: r["auroc"] for r in found}
    return [by_model.get(i) for i in range(len(models))]


def tune_classifier(rows: DataFrame, label_col: str, n_settings: int = 20, seed: int = 123,
                    model_path: str | None = None) -> DataFrame:
    """One row per tried setting with its validation AUROC; ``best`` marks the highest (lowest trial on ties).

    Texts are read once: their features are kept for every fit, the scoring of
    ``val`` and the final fit of the best setting. A few settings are fitted
    side by side, and all are scored in one pass.
    """
    spark = rows.sparkSession
    weights = balanced_weights(rows.where(F.col("split") == "train"), label_col)
    tok, tf, idf = text_pipeline().getStages()[:3]
    counts = tf.transform(tok.transform(_prepared(rows.where(F.col("split").isin("train", "val")), label_col, None))) \
        .join(F.broadcast(weights.select(F.col(label_col).cast("double").alias("label_index"), "weight")),
              "label_index", "left") \
        .select("id", "split", "label_index", "tf", F.coalesce("weight", F.lit(1.0)).alias("weight")).persist()
    try:
        idf_model = idf.fit(counts.where(F.col("split") == "train"))
        feats = idf_model.transform(counts).drop("tf").persist()
        feats.count()
    finally:
        counts.unpersist()
    try:
        tr, va = feats.where(F.col("split") == "train"), feats.where(F.col("split") == "val")

        def fit(s: dict) -> LogisticRegressionModel:
            return text_pipeline(s["reg_param"], s["elastic_net"], s["max_iter"],
                                 weighted=s["balanced"]).getStages()[-1].fit(tr)

        settings = sample_settings(n_settings, seed)
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            fits = [pool.submit(inheritable_thread_target(spark)(partial(fit, s))) for s in settings]
            models = [f.result() for f in fits]
        aucs = validation_aurocs(models, va)
        best = max(range(len(settings)),
                   key=lambda i: (aucs[i] if aucs[i] is not None and not math.isnan(aucs[i]) else -1.0, -i))
        if model_path is not None:
            PipelineModel(stages=[tok, tf, idf_model, fit(settings[best])]).write().save(model_path)
    finally:
        feats.unpersist()
    return spark.createDataFrame(
        [(i + 1, f"reg_param={s['reg_param']},elastic_net={s['elastic_net']},max_iter={s['max_iter']}", s["balanced"],
          aucs[i], i == best) for i, s in enumerate(settings)],
        "trial int, setting string, balanced boolean, val_auroc double, best boolean")


# --- pair matcher -----------------------------------------------------------------------

def overlap_features(samples: DataFrame) -> DataFrame:
    """Word-overlap features of each sample's two chunks."""
    a = F.array_distinct("adm_tokens")
    b = F.array_distinct("dis_tokens")
    inter = F.size(F.array_intersect(a, b)).cast("double")
    union = F.size(F.array_union(a, b)).cast("double")
    return samples.select("*", inter.alias("f_shared"),
                          F.when(union > 0, inter / union).otherwise(0.0).alias("f_jaccard"),
                          F.when(F.size(a) > 0, inter / F.size(a)).otherwise(0.0).alias("f_adm_cover"),
                          F.when(F.size(b) > 0, inter / F.size(b)).otherwise(0.0).alias("f_dis_cover"),
                          F.size("adm_tokens").cast("double").alias("f_adm_len"),
                          F.size("dis_tokens").cast("double").alias("f_dis_len"))


FEATURES = ["f_shared", "f_jaccard", "f_adm_cover", "f_dis_cover", "f_adm_len", "f_dis_len"]


def chunk_samples(pairs: DataFrame, seed: int = 123) -> DataFrame:
    """Aligned positives (label 0) and one negative each (label 1) with both chunks' tokens."""
    tokenized = sm.tokenize_pairs(pairs).select("doc_id", "side", "tokens")
    chunks = sm.even_chunks(tokenized, seed)
    samples = sm.matching_samples(pairs, seed)
    adm = chunks.where(F.col("side") == "admission").select("doc_id", F.col("chunk_no").alias("adm_chunk"),
                                                            F.col("tokens").alias("adm_tokens"))
    dis = chunks.where(F.col("side") == "discharge").select(F.col("doc_id").alias("dis_doc_id"),
                                                            F.col("chunk_no").alias("dis_chunk"),
                                                            F.col("tokens").alias("dis_tokens"))
    return samples.join(adm, ["doc_id", "adm_chunk"]).join(dis, ["dis_doc_id", "dis_chunk"])


def matcher_rows(pairs: DataFrame, seed: int) -> DataFrame:
    """Keys, label and features of the samples of ``pairs``, saved because fitting and scoring read them repeatedly."""
    rows = overlap_features(chunk_samples(pairs, seed))
    return rows.select("doc_id", "label", F.col("label").cast("double").alias("label_d"), *FEATURES) \
        .checkpoint(eager=True)


def train_pair_matcher(train_pairs: DataFrame, val_pairs: DataFrame, model_path: str,
                       seed: int = 123) -> tuple[DataFrame, float | None]:
    """Fit on samples of ``train_pairs``, score samples of ``val_pairs``: ``(id, y, score, pred)`` and accuracy."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label_d", regParam=0.01, maxIter=50)
    pipe = Pipeline(stages=[assembler, lr])
    model = pipe.fit(matcher_rows(train_pairs, seed))
    model.write().save(model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(matcher_rows(val_pairs, seed)).select(
        F.col("doc_id").alias("id"), F.col("label").cast("int").alias("y"),
        vector_to_array("probability")[1].alias("score"))
    out = scored.withColumn("pred", (F.col("score") >= 0.5).cast("int"))
    acc = out.agg(F.avg((F.col("pred") == F.col("y")).cast("double"))).collect()[0][0]
    return out, acc
