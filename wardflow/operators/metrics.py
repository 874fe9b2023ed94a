"""Exact evaluation metrics over long-form predictions ``(task, example_id, label, y, score, pred)``.

Each task has a kind: ``binary`` (one row per example, label ``1``),
``multiclass`` (one row per example and class; the true class has ``y = 1``,
the predicted one ``pred = 1``) or ``multilabel`` (one row per example and
label).  Rows equal in ``(task, example_id, label)`` are copies and count once.

Confusion counts are aggregated per (task, class), a table bounded by the
label space, and every metric is derived from it.  AUROC sorts the scores of
all groups at once (``auroc_by_group``).  Other rank statistics first collapse
rows to distinct values, then compute exact cumulative counts with
``prefix_counts``: values are bucketed by quantile per
group, bucket totals give each bucket's offset, and the cumulative count
inside a bucket is a window over that bucket only, so no step ranks a whole
table in one task.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kind of each task of the predictions table.
TASK_KINDS = {"mp": "binary", "los": "multiclass", "dia": "multilabel"}
# Buckets of a group's distinct values; a power of two.
PREFIX_BUCKETS = 1024
LOSS_EPS = 1e-15


def _kind_col(task_kinds: dict[str, str]) -> Column:
    m = F.create_map(*[x for k, v in task_kinds.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.col("task"))


def prepared(predictions: DataFrame, task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """Deduplicated predictions with a ``kind`` column; binary tasks keep label ``1`` only."""
    df = (predictions.dropDuplicates(["task", "example_id", "label"])
          .withColumn("kind", _kind_col(task_kinds))
          .where(F.col("kind").isNotNull()))
    return df.where((F.col("kind") != "binary") | (F.col("label") == "1"))


def examples(prep: DataFrame) -> DataFrame:
    """One row per binary or multi-class example: its true class ``t`` and predicted class ``p``."""
    binary = (prep.where(F.col("kind") == "binary")
              .select("task", "kind", "example_id", F.col("y").cast("string").alias("t"),
                      F.col("pred").cast("string").alias("p")))
    multi = (prep.where(F.col("kind") == "multiclass")
             .groupBy("task", "kind", "example_id")
             .agg(F.max(F.when(F.col("y") == 1, F.col("label"))).alias("t"),
                  F.max(F.when(F.col("pred") == 1, F.col("label"))).alias("p")))
    return binary.unionByName(multi)


def confusion_counts(prep: DataFrame) -> DataFrame:
    """``(task, kind, class, tp, fp, fn)`` for every class of every task."""
    ex = examples(prep)
    one, zero = F.lit(1), F.lit(0)
    # Binary and multi-class: the true class gets a tp or fn event, the
    # predicted class an fp event when it differs from the true class.
    true_ev = ex.where(F.col("t").isNotNull()).select(
        "task", "kind", F.col("t").alias("class"),
        F.when(F.col("t") == F.col("p"), one).otherwise(zero).alias("tp"), zero.alias("fp"),
        F.when(F.col("t") == F.col("p"), zero).otherwise(one).alias("fn"))
    pred_ev = ex.where(F.col("p").isNotNull() & ~F.col("t").eqNullSafe(F.col("p"))).select(
        "task", "kind", F.col("p").alias("class"), zero.alias("tp"), one.alias("fp"), zero.alias("fn"))
    # Binary tasks always have both classes, even when one never occurs.
    both = ex.where(F.col("kind") == "binary").select("task", "kind").distinct() \
        .select("task", "kind", F.explode(F.array(F.lit("0"), F.lit("1"))).alias("class"),
                zero.alias("tp"), zero.alias("fp"), zero.alias("fn"))
    cells = prep.where(F.col("kind") == "multilabel").select(
        "task", "kind", F.col("label").alias("class"),
        ((F.col("y") == 1) & (F.col("pred") == 1)).cast("int").alias("tp"),
        ((F.col("y") == 0) & (F.col("pred") == 1)).cast("int").alias("fp"),
        ((F.col("y") == 1) & (F.col("pred") == 0)).cast("int").alias("fn"))
    return (true_ev.unionByName(pred_ev).unionByName(both).unionByName(cells)
            .groupBy("task", "kind", "class")
            .agg(F.sum("tp").cast("bigint").alias("tp"), F.sum("fp").cast("bigint").alias("fp"),
                 F.sum("fn").cast("bigint").alias("fn")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return _ratio(2 * tp, 2 * tp + fp + fn)


def accuracy(predictions: DataFrame, task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """Share of correct predictions: per example (binary, multi-class), per cell (multi-label)."""
    return _accuracy(prepared(predictions, task_kinds))


def _accuracy(prep: DataFrame) -> DataFrame:
    ex = examples(prep).select("task", F.coalesce(F.col("t") == F.col("p"), F.lit(False)).alias("ok"))
    cells = prep.where(F.col("kind") == "multilabel").select("task", (F.col("y") == F.col("pred")).alias("ok"))
    return (ex.unionByName(cells).groupBy("task")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("ok").cast("double")).alias("accuracy")))


def f1_scores(predictions: DataFrame, task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """Macro and micro F1 per task, and per-class F1 of both classes for binary tasks."""
    cc = confusion_counts(prepared(predictions, task_kinds))
    return _f1_from_counts(cc)


def _f1_from_counts(cc: DataFrame) -> DataFrame:
    f1 = _f1(F.col("tp"), F.col("fp"), F.col("fn"))
    binary = F.col("kind") == "binary"
    return (cc.groupBy("task")
            .agg(F.avg(f1).alias("f1_macro"),
                 _f1(F.sum("tp"), F.sum("fp"), F.sum("fn")).alias("f1_micro"),
                 F.max(F.when(binary & (F.col("class") == "0"), f1)).alias("f1_0"),
                 F.max(F.when(binary & (F.col("class") == "1"), f1)).alias("f1_1")))


def matthews_correlation(predictions: DataFrame, task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """Binary and multi-class MCC from the confusion margins; null for multi-label tasks."""
    cc = confusion_counts(prepared(predictions, task_kinds))
    return _mcc_from_counts(cc)


def _mcc_from_counts(cc: DataFrame) -> DataFrame:
    t_k = (F.col("tp") + F.col("fn")).cast("double")
    p_k = (F.col("tp") + F.col("fp")).cast("double")
    per_task = cc.groupBy("task", "kind").agg(
        F.sum(F.col("tp").cast("double")).alias("c"), F.sum(t_k).alias("s"),
        F.sum(p_k * t_k).alias("pt"), F.sum(p_k * p_k).alias("pp"), F.sum(t_k * t_k).alias("tt"))
    den = F.sqrt((F.col("s") * F.col("s") - F.col("pp")) * (F.col("s") * F.col("s") - F.col("tt")))
    mcc = F.when(F.col("kind") == "multilabel", F.lit(None).cast("double")) \
        .when(den == 0, F.lit(0.0)) \
        .otherwise((F.col("c") * F.col("s") - F.col("pt")) / den)
    return per_task.select("task", mcc.alias("mcc"))


def classification_report(predictions: DataFrame, task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """Precision, recall, F1 and support per class, plus micro, macro and weighted averages."""
    cc = confusion_counts(prepared(predictions, task_kinds))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    per_class = cc.select("task", "class", _ratio(tp, tp + fp).alias("precision"),
                          _ratio(tp, tp + fn).alias("recall"), _f1(tp, fp, fn).alias("f1"),
                          (tp + fn).cast("bigint").alias("support"))
    sums = cc.groupBy("task").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    micro = sums.select("task", F.lit("micro avg").alias("class"), _ratio(tp, tp + fp).alias("precision"),
                        _ratio(tp, tp + fn).alias("recall"), _f1(tp, fp, fn).alias("f1"),
                        (tp + fn).cast("bigint").alias("support"))
    sup = F.col("support").cast("double")
    macro = per_class.groupBy("task").agg(
        F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), F.sum("support").alias("support"))

    def wavg(c: str) -> Column:
        return F.when(F.sum(sup) == 0, F.lit(0.0)).otherwise(F.sum(F.col(c) * sup) / F.sum(sup))

    weighted = per_class.groupBy("task").agg(
        F.lit("weighted avg").alias("class"), wavg("precision").alias("precision"),
        wavg("recall").alias("recall"), wavg("f1").alias("f1"), F.sum("support").alias("support"))
    return per_class.unionByName(micro).unionByName(macro).unionByName(weighted)


def with_quantile_bucket(values: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add ``_b``, the quantile bucket of each row's value within its group.

    The cuts are approximate quantiles of the group's rows, so buckets hold about
    equally many rows however the values cluster; equal values share a bucket.
    """
    g = list(group_cols)
    shares = [i / PREFIX_BUCKETS for i in range(1, PREFIX_BUCKETS)]
    cuts = values.groupBy(*g).agg(F.percentile_approx(value_col, shares).alias("_cuts"))
    # Binary search for the number of cuts that do not exceed the value.  Plain columns instead of a lambda
    # keep it in the generated code of the join, which would otherwise hold the cuts once for each row.
    placed = values.join(cuts, g).withColumn("_b", F.lit(0))
    for i in reversed(range(PREFIX_BUCKETS.bit_length() - 1)):
        further = F.col("_b") + (1 << i)
        placed = placed.withColumn("_b", F.when(F.element_at("_cuts", further) <= F.col(value_col), further)
                                   .otherwise(F.col("_b")))
    return placed.drop("_cuts")


def prefix_counts(df: DataFrame, group_cols: Sequence[str], value_col: str, count_cols: Sequence[str]) -> DataFrame:
    """Per (group, distinct value): the summed counts and the sums over strictly lower values.

    Output columns: groups, ``value_col``, each count column, ``below_<count>``
    and ``total_<count>`` (the group total).
    """
    g = list(group_cols)
    sums = [F.sum(c).cast("bigint").alias(c) for c in count_cols]
    dist = with_quantile_bucket(df.groupBy(*g, value_col).agg(*sums), g, value_col)
    btot = dist.groupBy(*g, "_b").agg(*[F.sum(c).alias("_bt_" + c) for c in count_cols])
    before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    btot = btot.select(*g, "_b",
                       *[F.coalesce(F.sum("_bt_" + c).over(before), F.lit(0)).alias("_off_" + c)
                         for c in count_cols],
                       *[F.sum("_bt_" + c).over(whole).alias("total_" + c) for c in count_cols])
    inner = Window.partitionBy(*g, "_b").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    out = dist.select(*g, "_b", value_col, *count_cols,
                      *[F.coalesce(F.sum(c).over(inner), F.lit(0)).alias("_in_" + c) for c in count_cols])
    out = out.join(btot, [*g, "_b"])
    return out.select(*g, value_col, *count_cols,
                      *[(F.col("_off_" + c) + F.col("_in_" + c)).cast("bigint").alias("below_" + c)
                        for c in count_cols],
                      *[F.col("total_" + c).cast("bigint") for c in count_cols])


def auroc_by_group(rows: DataFrame, group_cols: Sequence[str], score_col: str = "score",
                   positive: Column | None = None) -> DataFrame:
    """Exact AUROC per group, ties counted half: ``(groups, n_pos, n_neg, auroc)``.

    ``positive`` marks positive rows (default ``y = 1``).  AUROC is null when
    a group lacks positives or negatives.

    All groups are sorted together: their distinct scores are dealt to tasks by
    range, so a large group spreads over many tasks and small ones share one.
    Each task counts the negatives below each positive among its own scores;
    what lower ranges of the group hold is carried over from one row for each
    task and group.
    """
    g = list(group_cols)
    positive = positive if positive is not None else (F.col("y") == 1)
    scores = (rows.select(*g, F.col(score_col).cast("double").alias("_s"), positive.cast("int").alias("_pos"))
              .groupBy(*g, "_s").agg(F.sum("_pos").alias("_pos"), F.sum(1 - F.col("_pos")).alias("_neg")))
    ranged = scores.repartitionByRange(*g, "_s").withColumn("_range", F.spark_partition_id())
    below = Window.partitionBy(*g, "_range").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("_pos") * (F.coalesce(F.sum("_neg").over(below), F.lit(0)).cast("double") + F.col("_neg") / 2.0)
    parts = (ranged.withColumn("_won", won).groupBy(*g, "_range")
             .agg(*[F.sum(c).alias(c) for c in ("_won", "_pos", "_neg")]))
    earlier = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.col("_pos").cast("double") * F.coalesce(F.sum("_neg").over(earlier), F.lit(0))
    groups = parts.withColumn("_won", F.col("_won") + carried).groupBy(*g).agg(
        F.sum("_won").alias("_won"), F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"))
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return groups.select(*g, "n_pos", "n_neg", F.when(pairs > 0, F.col("_won") / pairs).alias("auroc"))


def binary_auroc(predictions: DataFrame, task: str = "mp", task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """One row: positives, negatives and the exact AUROC of a binary task."""
    prep = prepared(predictions, task_kinds).where(F.col("task") == task)
    res = auroc_by_group(prep, ["task"])
    base = prep.agg(F.coalesce(F.sum((F.col("y") == 1).cast("bigint")), F.lit(0)).alias("n_pos"),
                    F.coalesce(F.sum((F.col("y") == 0).cast("bigint")), F.lit(0)).alias("n_neg"))
    return _with_optional(base, res.select("auroc"))


def _with_optional(base: DataFrame, value: DataFrame) -> DataFrame:
    """Attach the single value row (possibly absent) to the single base row."""
    keyed_base = base.withColumn("_k", F.lit(1))
    keyed_val = value.withColumn("_k", F.lit(1))
    return keyed_base.join(F.broadcast(keyed_val), "_k", "left").drop("_k")


def multilabel_auroc(predictions: DataFrame, task: str = "dia",
                     task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """Per-label exact AUROC averaged plainly and by positives over labels with both classes."""
    per = multilabel_auroc_per_label(predictions, task, task_kinds)
    return per.agg(F.count("auroc").alias("n_labels"), F.avg("auroc").alias("macro"),
                   (F.sum(F.col("auroc") * F.col("n_pos")) / F.sum(F.when(F.col("auroc").isNotNull(),
                                                                          F.col("n_pos")))).alias("weighted"))


def multilabel_auroc_per_label(predictions: DataFrame, task: str = "dia",
                               task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    prep = prepared(predictions, task_kinds).where(F.col("task") == task)
    return auroc_by_group(prep, ["label"])


def multiclass_auroc(predictions: DataFrame, task: str = "los",
                     task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """One-vs-one AUROC over pairs of occurring true classes, plain and weighted by pair size."""
    prep = prepared(predictions, task_kinds).where(F.col("task") == task)
    return _class_pairs(auroc_by_group(_one_vs_one(prep), ["task", "a", "b"])).agg(
        F.count("auroc").alias("n_pairs"), F.avg("auroc").alias("macro"), _weighted_auroc().alias("weighted"))


def _weighted_auroc() -> Column:
    """Mean AUROC by ``weight`` over the rows that have one."""
    return F.sum(F.col("auroc") * F.col("weight")) / F.sum(F.when(F.col("auroc").isNotNull(), F.col("weight")))


def _one_vs_one(prep: DataFrame) -> DataFrame:
    """Scores of multi-class examples by directed class pair: ``(task, a, b, y, score)``.

    In the pair ``(a, b)``, examples of class ``a`` should get higher scores
    for ``a`` than those of class ``b``.  An example's score for its own class
    enters one pair for each other class, any other score one pair.  The class
    lists, one row for each task, are joined.
    """
    truth = F.max(F.when(F.col("y") == 1, F.col("label"))).over(Window.partitionBy("task", "example_id"))
    classes = prep.where(F.col("y") == 1).groupBy("task").agg(F.collect_set("label").alias("_classes"))
    own = F.col("label") == F.col("_true")
    rivals = F.when(own, F.array_remove("_classes", F.col("label"))).otherwise(F.array("_true"))
    return (prep.select("task", "example_id", "label", "score", "y").withColumn("_true", truth)
            .where(F.col("_true").isNotNull()).join(F.broadcast(classes), "task")
            .select("task", F.col("label").alias("a"), F.explode(rivals).alias("b"), own.cast("int").alias("y"), "score"))


def _class_pairs(directed: DataFrame) -> DataFrame:
    """Mean of both directions of each class pair, with the pair's examples as ``weight``."""
    return (directed.groupBy("task", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.avg("auroc").alias("auroc"), F.max(F.when(F.col("auroc").isNotNull(), F.col("n_pos") + F.col("n_neg")))
                 .alias("weight")))


def mean_loss(predictions: DataFrame, task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """Mean cross-entropy per task over its examples, with clipped probabilities."""
    prep = prepared(predictions, task_kinds)
    p = F.least(F.greatest(F.col("score"), F.lit(LOSS_EPS)), F.lit(1 - LOSS_EPS))
    bce = -(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p))
    nll = F.when(F.col("y") == 1, -F.log(p)).otherwise(F.lit(0.0))
    row_loss = F.when(F.col("kind") == "multiclass", nll).otherwise(bce)
    per_example = prep.groupBy("task", "example_id").agg(F.sum(row_loss).alias("l"))
    return per_example.groupBy("task").agg(F.count(F.lit(1)).alias("n"), F.avg("l").alias("loss"))


def regression_metrics(predictions: DataFrame, task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """Squared error, R squared, Pearson and Spearman (mid-ranks) of (score, y) per task."""
    prep = prepared(predictions, task_kinds).select("task", "example_id", "label",
                                                    F.col("score").cast("double").alias("score"),
                                                    F.col("y").cast("double").alias("yv"))
    ranks = {}
    for c in ("score", "yv"):
        pc = prefix_counts(prep.select("task", c, F.lit(1).alias("n")), ["task"], c, ["n"])
        ranks[c] = pc.select("task", c, (F.col("below_n") + (F.col("n") + 1) / 2.0).alias("r_" + c))
    ranked = prep.join(ranks["score"], ["task", "score"]).join(ranks["yv"], ["task", "yv"])
    sd_s, sd_y = F.stddev_pop("score"), F.stddev_pop("yv")
    sd_rs, sd_ry = F.stddev_pop("r_score"), F.stddev_pop("r_yv")
    ss_res = F.sum((F.col("yv") - F.col("score")) ** 2)
    ss_tot = F.var_pop("yv") * F.count(F.lit(1))
    return ranked.groupBy("task").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("score") - F.col("yv")) ** 2).alias("mse"),
        F.when(ss_tot > 0, 1 - ss_res / ss_tot).alias("r2"),
        F.when((sd_s > 0) & (sd_y > 0), F.corr("score", "yv")).alias("pearson"),
        F.when((sd_rs > 0) & (sd_ry > 0), F.corr("r_score", "r_yv")).alias("spearman"))


def decision_thresholds(predictions: DataFrame, task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """Per label of binary and multi-label tasks: the score cut with the best F1, the highest one of ties.

    An example counts as predicted positive from the cut upwards.  A label
    without positives has no cut.
    """
    prep = prepared(predictions, task_kinds).where(F.col("kind").isin("binary", "multilabel"))
    positive = F.col("y") == 1
    flagged = prep.select("task", "label", F.col("score").cast("double").alias("threshold"),
                          positive.cast("int").alias("pos"), (~positive).cast("int").alias("neg"))
    tp, fn = F.col("total_pos") - F.col("below_pos"), F.col("below_pos")
    fp = F.col("total_neg") - F.col("below_neg")
    cuts = prefix_counts(flagged, ["task", "label"], "threshold", ["pos", "neg"]).select(
        "task", "label", "total_pos", "threshold", _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"), _f1(tp, fp, fn).alias("f1"))
    columns = ["threshold", "precision", "recall", "f1"]
    best = cuts.groupBy("task", "label").agg(
        F.first("total_pos").alias("positives"),
        F.max_by(F.struct(*columns), F.struct("f1", "threshold")).alias("best"))
    return best.select("task", "label", "positives",
                       *[F.when(F.col("positives") > 0, F.col("best")[c]).alias(c) for c in columns])


def class_weights(predictions: DataFrame, task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """Balanced weights ``n / (k * n_c)`` per class of binary and multi-class tasks."""
    ex = examples(prepared(predictions, task_kinds)).where(F.col("t").isNotNull())
    counts = ex.groupBy("task", F.col("t").alias("class")).agg(F.count(F.lit(1)).alias("n_c"))
    w = Window.partitionBy("task")
    return counts.select("task", "class", "n_c",
                         (F.sum("n_c").over(w).cast("double")
                          / (F.count(F.lit(1)).over(w) * F.col("n_c"))).alias("weight"))


def class_probabilities(predictions: DataFrame, task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """Softmax of per-class logits for multi-class tasks; ``P(class 1)`` for binary ones.

    Scores stand in for logits. The softmax subtracts the row maximum first.
    """
    prep = prepared(predictions, task_kinds).where(F.col("kind").isin("binary", "multiclass"))
    per = prep.groupBy("task", "kind", "example_id").agg(
        F.array_sort(F.collect_list(F.struct("label", "score"))).alias("ls"))
    logits = F.transform("ls", lambda e: e["score"])
    mx = F.array_max(logits)
    exps = F.transform(logits, lambda v: F.exp(v - mx))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, v: acc + v)
    soft = F.transform(exps, lambda v: v / total)
    sig = F.array(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.element_at(logits, 1))))
    return per.select("task", "example_id",
                      F.when(F.col("kind") == "binary", sig).otherwise(soft).alias("probs"))


def probability_vectors(predictions: DataFrame, task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """Per task and example: scores and y values in label order (code point), as arrays.

    A label a task has but an example lacks gets null at its place.
    """
    prep = predictions.dropDuplicates(["task", "example_id", "label"])
    spaces = prep.groupBy("task").agg(F.collect_set("label").alias("space"))
    per = prep.groupBy("task", "example_id").agg(F.collect_list(F.struct("label", "score", "y")).alias("own"))
    lacking = F.transform(F.array_except("space", F.col("own.label")), lambda label: F.struct(
        label.alias("label"), F.lit(None).cast(predictions.schema["score"].dataType).alias("score"),
        F.lit(None).cast(predictions.schema["y"].dataType).alias("y")))
    full = per.join(spaces, "task").select("task", "example_id", F.array_sort(F.concat("own", lacking)).alias("v"))
    return full.select("task", "example_id", F.col("v.score").alias("probs"), F.col("v.y").alias("labels"))


def evaluate(predictions: DataFrame, task_kinds: dict[str, str] = TASK_KINDS) -> DataFrame:
    """The standard bundle, one row per task and metric name.

    ``acc``, ``f1_macro``, ``f1_micro``, ``mcc``, ``roc_auc`` for every task;
    ``f1_0`` and ``f1_1`` for binary tasks; ``roc_auc_weighted`` for
    multi-class and multi-label tasks.
    """
    return evaluate_prepared(prepared(predictions, task_kinds))


BUNDLE = ("acc", "f1_macro", "f1_micro", "mcc", "roc_auc", "f1_0", "f1_1", "roc_auc_weighted")


def evaluate_prepared(prep: DataFrame) -> DataFrame:
    """The bundle of ``evaluate`` from rows of ``prepared``; several metrics read them, so save them first."""
    counts = confusion_counts(prep)
    tables = [_accuracy(prep).select("task", F.col("accuracy").alias("acc")), _f1_from_counts(counts),
              _mcc_from_counts(counts), _auroc_bundle(prep), prep.select("task", "kind").distinct()]
    found = functools.reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), tables)
    # One row per task: every table has at most one value of a metric for it.
    wide = found.groupBy("task").agg(*[F.max(c).alias(c) for c in ("kind", *BUNDLE)])
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in BUNDLE]))
    binary = F.col("kind") == "binary"
    return (wide.select("task", "kind", rows.alias("m")).select("task", "kind", "m.metric", "m.value")
            .where(F.when(F.col("metric").isin("f1_0", "f1_1"), binary)
                   .when(F.col("metric") == "roc_auc_weighted", ~binary).otherwise(True)).drop("kind"))


def _auroc_bundle(prep: DataFrame) -> DataFrame:
    """``(task, roc_auc, roc_auc_weighted)`` for every task by its kind, from one sort of all scores."""
    kind, none = F.col("kind"), F.lit("")
    label = F.when(kind == "multilabel", F.col("label")).otherwise(none)
    rows = (prep.where(kind != "multiclass").select("task", "kind", label.alias("a"), none.alias("b"), "y", "score")
            .unionByName(_one_vs_one(prep.where(kind == "multiclass")).withColumn("kind", F.lit("multiclass"))))
    found = auroc_by_group(rows, ["task", "kind", "a", "b"])
    pairs = _class_pairs(found.where(kind == "multiclass"))
    single = found.where(kind != "multiclass").select("task", "a", "b", "auroc", F.col("n_pos").alias("weight"))
    return single.unionByName(pairs).groupBy("task").agg(F.avg("auroc").alias("roc_auc"),
                                                         _weighted_auroc().alias("roc_auc_weighted"))


# DuckDB statements of the metrics over a ``predictions`` view, by brute force
# where that is clearer (pair counting for AUROC).
_DEDUPED = "SELECT DISTINCT task, example_id, label, y, score, pred FROM predictions"

CONFUSION_COUNTS_SQL = f"""
WITH p AS ({_DEDUPED}),
ex AS (
  SELECT task, example_id, CAST(y AS VARCHAR) AS t, CAST(pred AS VARCHAR) AS pr FROM p
  WHERE task = 'mp' AND label = '1'
  UNION ALL
  SELECT task, example_id, max(label) FILTER (WHERE y = 1), max(label) FILTER (WHERE pred = 1)
  FROM p WHERE task = 'los' GROUP BY task, example_id
), ev AS (
  SELECT task, t AS class, CASE WHEN t = pr THEN 1 ELSE 0 END AS tp, 0 AS fp,
         CASE WHEN t = pr THEN 0 ELSE 1 END AS fn FROM ex WHERE t IS NOT NULL
  UNION ALL SELECT task, pr, 0, 1, 0 FROM ex WHERE pr IS NOT NULL AND t IS DISTINCT FROM pr
  UNION ALL SELECT DISTINCT task, v.c, 0, 0, 0 FROM ex, (VALUES ('0'), ('1')) v(c) WHERE task = 'mp'
  UNION ALL SELECT task, label, CASE WHEN y = 1 AND pred = 1 THEN 1 ELSE 0 END,
         CASE WHEN y = 0 AND pred = 1 THEN 1 ELSE 0 END, CASE WHEN y = 1 AND pred = 0 THEN 1 ELSE 0 END
  FROM p WHERE task = 'dia'
), cc AS (SELECT task, class, sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn FROM ev GROUP BY task, class)
"""

ACCURACY_SQL = f"""
WITH p AS ({_DEDUPED}),
ex AS (SELECT example_id, max(label) FILTER (WHERE y = 1) AS t, max(label) FILTER (WHERE pred = 1) AS pr
       FROM p WHERE task = 'los' GROUP BY example_id),
r AS (
  SELECT 'mp' AS task, count(*) AS n, avg(CASE WHEN pred = y THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM p WHERE task = 'mp' AND label = '1'
  UNION ALL SELECT 'los', count(*), avg(CASE WHEN t = pr THEN 1.0 ELSE 0.0 END) FROM ex
  UNION ALL SELECT 'dia', count(*), avg(CASE WHEN pred = y THEN 1.0 ELSE 0.0 END) FROM p WHERE task = 'dia'
)
SELECT * FROM r WHERE n > 0
"""

F1_SCORES_SQL = CONFUSION_COUNTS_SQL + """
SELECT task, avg(f1) AS f1_macro,
       CASE WHEN 2 * sum(tp) + sum(fp) + sum(fn) = 0 THEN 0.0
            ELSE 2.0 * sum(tp) / (2 * sum(tp) + sum(fp) + sum(fn)) END AS f1_micro,
       max(f1) FILTER (WHERE task = 'mp' AND class = '0') AS f1_0,
       max(f1) FILTER (WHERE task = 'mp' AND class = '1') AS f1_1
FROM (SELECT *, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM cc)
GROUP BY task
"""

MATTHEWS_CORRELATION_SQL = CONFUSION_COUNTS_SQL + """
, m AS (SELECT task, sum(tp)::DOUBLE AS c, sum(tp + fn)::DOUBLE AS s, sum((tp + fp) * (tp + fn))::DOUBLE AS pt,
               sum((tp + fp) * (tp + fp))::DOUBLE AS pp, sum((tp + fn) * (tp + fn))::DOUBLE AS tt
        FROM cc GROUP BY task)
SELECT task, CASE WHEN task = 'dia' THEN NULL
                  WHEN (s * s - pp) * (s * s - tt) = 0 THEN 0.0
                  ELSE (c * s - pt) / sqrt((s * s - pp) * (s * s - tt)) END AS mcc
FROM m
"""

BINARY_AUROC_SQL = f"""
WITH p AS (SELECT DISTINCT example_id, y, score FROM ({_DEDUPED}) WHERE task = 'mp' AND label = '1'),
c AS (SELECT count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg FROM p),
w AS (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS w
      FROM p a JOIN p b ON a.y = 1 AND b.y = 0)
SELECT n_pos, n_neg, CASE WHEN n_pos * n_neg > 0 THEN w / (n_pos * n_neg) END AS auroc FROM c, w
"""

MULTILABEL_AUROC_SQL = f"""
WITH p AS (SELECT example_id, label, y, score FROM ({_DEDUPED}) WHERE task = 'dia'),
lab AS (SELECT label, count(*) FILTER (WHERE y = 1) AS np, count(*) FILTER (WHERE y = 0) AS nn
        FROM p GROUP BY label),
pairs AS (SELECT a.label, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5
                                   ELSE 0.0 END) AS w
          FROM p a JOIN p b ON a.label = b.label AND a.y = 1 AND b.y = 0 GROUP BY a.label),
auc AS (SELECT lab.label, np, w / (np * nn) AS auc FROM lab JOIN pairs USING (label) WHERE np > 0 AND nn > 0)
SELECT count(*) AS n_labels, avg(auc) AS macro, sum(auc * np) / sum(np) AS weighted FROM auc
"""

MULTICLASS_AUROC_SQL = f"""
WITH p AS (SELECT example_id, label, y, score FROM ({_DEDUPED}) WHERE task = 'los'),
t AS (SELECT example_id, max(label) FILTER (WHERE y = 1) AS t FROM p GROUP BY example_id),
cls AS (SELECT t, count(*) AS n FROM t WHERE t IS NOT NULL GROUP BY t),
sc AS (SELECT p.example_id, p.label AS j, p.score, t.t FROM p JOIN t USING (example_id) WHERE t.t IS NOT NULL),
dir AS (SELECT a.j, b.t AS k,
               sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS w
        FROM sc a JOIN sc b ON a.j = b.j AND a.t = a.j AND b.t <> a.j GROUP BY a.j, b.t),
da AS (SELECT j, k, w / (cj.n * ck.n) AS auc FROM dir JOIN cls cj ON cj.t = j JOIN cls ck ON ck.t = k),
und AS (SELECT least(j, k) AS a, greatest(j, k) AS b, avg(auc) AS v FROM da GROUP BY 1, 2)
SELECT count(*) AS n_pairs, avg(v) AS macro, sum(v * (ca.n + cb.n)) / sum(ca.n + cb.n) AS weighted
FROM und JOIN cls ca ON ca.t = a JOIN cls cb ON cb.t = b
"""

MEAN_LOSS_SQL = f"""
WITH p AS (SELECT *, least(greatest(score, 1e-15), 1 - 1e-15) AS q FROM ({_DEDUPED})
           WHERE task IN ('los', 'dia') OR (task = 'mp' AND label = '1')),
e AS (SELECT task, example_id,
             sum(CASE WHEN task = 'los' THEN CASE WHEN y = 1 THEN -ln(q) ELSE 0.0 END
                      ELSE -(y * ln(q) + (1 - y) * ln(1 - q)) END) AS l
      FROM p GROUP BY task, example_id)
SELECT task, count(*) AS n, avg(l) AS loss FROM e GROUP BY task
"""

DECISION_THRESHOLDS_SQL = f"""
WITH p AS (SELECT task, label, y, score FROM ({_DEDUPED}) WHERE task = 'dia' OR (task = 'mp' AND label = '1')),
n AS (SELECT task, label, count(*) FILTER (WHERE y = 1) AS positives FROM p GROUP BY task, label),
c AS (SELECT DISTINCT task, label, score AS threshold FROM p),
k AS (SELECT task, label, threshold, count(*) FILTER (WHERE y = 1) AS tp, count(*) AS predicted
      FROM c JOIN p USING (task, label) WHERE score >= threshold GROUP BY task, label, threshold),
r AS (SELECT *, 2.0 * tp / (predicted + positives) AS f1,
             row_number() OVER (PARTITION BY task, label
                                ORDER BY 2.0 * tp / (predicted + positives) DESC, threshold DESC) AS place
      FROM k JOIN n USING (task, label))
SELECT task, label, positives, CASE WHEN positives > 0 THEN threshold END AS threshold,
       CASE WHEN positives > 0 THEN tp::DOUBLE / predicted END AS precision,
       CASE WHEN positives > 0 THEN tp::DOUBLE / positives END AS recall,
       CASE WHEN positives > 0 THEN f1::DOUBLE END AS f1
FROM r WHERE place = 1
"""

CLASS_WEIGHTS_SQL =CONFUSION_COUNTS_SQL.replace("), cc AS", "), unused AS") + """
, k AS (SELECT task, t AS class, count(*) AS n_c FROM ex WHERE t IS NOT NULL GROUP BY task, t)
SELECT task, class, n_c, (sum(n_c) OVER (PARTITION BY task))::DOUBLE
       / (count(*) OVER (PARTITION BY task) * n_c) AS weight FROM k
"""


# Label subsets of the multi-label task evaluated on their own.
RISK_FACTOR_LABELS = ("401", "272", "414", "250", "278")
SUBSET_METRICS = ("acc", "f1_macro", "f1_micro", "roc_auc", "roc_auc_weighted")


def label_subset_metrics(predictions: DataFrame, task: str = "dia") -> DataFrame:
    """Multi-label metrics restricted to three-digit codes and to the risk-factor codes."""
    from wardflow.functions.codes import is_three_digit
    rows = predictions.where(F.col("task") == task)
    three = rows.where(is_three_digit(F.col("label"))).withColumn("task", F.lit("three_digit"))
    risk = rows.where(F.col("label").isin(*RISK_FACTOR_LABELS)).withColumn("task", F.lit("risk_factor"))
    kinds = {"three_digit": "multilabel", "risk_factor": "multilabel"}
    bundle = evaluate(three.unionByName(risk), kinds)
    # Every (subset, metric) pair is reported, null where a subset has no rows.
    grid = predictions.sparkSession.createDataFrame(
        [(k, m) for k in kinds for m in SUBSET_METRICS], "subset string, metric string")
    return (grid.join(bundle.withColumnRenamed("task", "subset"), ["subset", "metric"], "left")
            .select("subset", "metric", "value"))
