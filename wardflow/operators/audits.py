"""Data checks and summaries that guard the dataset builds.

Validation tags each raw note with its first failing check; funnels and
label distributions count what survives each step; approximate profiles use
sketches (HyperLogLog++ distinct counts, percentile summaries) that merge
map-side, so a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import codes
from wardflow.functions.text import UNICODE_WHITESPACE
from wardflow.operators import cohort as ch

# Checks in the order they are applied; a row reports the first it fails.
NOTE_CHECKS = ("null_text", "no_stay", "unknown_stay", "category_variant", "repeated_row")


def notes_validation(notes: DataFrame, admissions: DataFrame) -> DataFrame:
    """``(row_id, reason)`` for every note failing a check, each repeated copy counted.

    Identical rows are grouped by a digest of the whole row (partial counts
    merge map-side), carrying only the fields the checks read.  A group that
    fails one of the first four checks reports it for every copy; one that
    passes reports ``repeated_row`` for every copy beyond the first.  Copies
    are regenerated from the count in blocks, so even a row repeated a
    billion times never builds one large array.
    """
    stays = admissions.select("hadm_id").distinct().withColumn("_known", F.lit(True))
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in notes.columns])), 256)
    grouped = (notes.groupBy(digest.alias("_row"))
               .agg(F.first("row_id").alias("row_id"), F.first(F.col("text").isNull()).alias("_no_text"),
                    F.first("hadm_id").alias("hadm_id"), F.first("category").alias("category"),
                    F.count(F.lit(1)).alias("_n"))
               .join(stays, "hadm_id", "left"))
    variant = ((F.col("category") != F.lit(ch.DISCHARGE_CATEGORY))
               & (F.lower(F.btrim(F.col("category"), F.lit(UNICODE_WHITESPACE))) == ch.DISCHARGE_CATEGORY.lower()))
    first = (F.when(F.col("_no_text"), "null_text")
             .when(F.col("hadm_id").isNull(), "no_stay")
             .when(F.col("_known").isNull(), "unknown_stay")
             .when(variant, "category_variant"))
    tagged = grouped.select("row_id", first.alias("reason"), "_n")
    failing = tagged.where(F.col("reason").isNotNull()).withColumn("_from", F.lit(1))
    repeated = (tagged.where(F.col("reason").isNull() & (F.col("_n") > 1))
                .withColumn("reason", F.lit("repeated_row")).withColumn("_from", F.lit(2)))
    block = 4096
    blocks = failing.unionByName(repeated).select(
        "row_id", "reason", "_n", "_from", F.explode(F.sequence(F.lit(0), F.floor(
            (F.col("_n") - F.col("_from")) / block).cast("int"))).alias("_b"))
    lo = F.col("_from") + F.col("_b") * block
    hi = F.least(F.col("_n"), lo + block - 1)
    return blocks.select("row_id", "reason", F.explode(F.sequence(lo, hi)).alias("_k")).select("row_id", "reason")


def reason_counts(failures: DataFrame) -> DataFrame:
    return failures.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def code_patient_counts_approx(facts: DataFrame, kind: str = "diagnosis", rsd: float = 0.01) -> DataFrame:
    """Per short code: approximate distinct patients (HyperLogLog++) and the exact row count."""
    short = codes.short_code(F.col("icd9_code"), kind)
    return (facts.where(F.col("icd9_code").isNotNull())
            .groupBy(short.alias("short_code"))
            .agg(F.approx_count_distinct("subject_id", rsd).cast("bigint").alias("patients"),
                 F.count(F.lit(1)).alias("rows")))


def note_length_quantiles(notes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact row count and approximate p25, p50, p75 and p99 of text length (code points)."""
    length = F.length("text")
    q = F.percentile_approx(length, [0.25, 0.5, 0.75, 0.99], accuracy)
    return (notes.where(F.col("text").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("category", "n", *[F.col("q")[i].cast("bigint").alias(n)
                                       for i, n in enumerate(["p25", "p50", "p75", "p99"])]))


def count_step(step_no: int, step: str, rows: DataFrame, key: str = "hadm_id") -> DataFrame:
    return rows.agg(F.lit(step_no).alias("step_no"), F.lit(step).alias("step"),
                    F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("stays"))


def label_distribution(rows: DataFrame, task: str, class_col: str, multi: bool = False) -> DataFrame:
    """``(task, split, class, n, share)``: examples per class over examples of the task and split."""
    cls = F.explode(F.array_distinct(F.split(F.col(class_col), ","))) if multi else F.col(class_col).cast("string")
    per = rows.select("split", "id", cls.alias("class"))
    n_split = rows.groupBy("split").agg(F.count(F.lit(1)).alias("_total"))
    counts = per.groupBy("split", "class").agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(F.broadcast(n_split), "split")
            .select(F.lit(task).alias("task"), "split", "class", "n",
                    (F.col("n") / F.col("_total")).alias("share")))


