"""Seeded splits and permutations: exact sizes, no shared patients, independence of partitioning."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from wardflow.operators import splits as sp


def test_holdout_sizes(spark):
    docs = spark.range(10).withColumnRenamed("id", "doc_id")
    got = Counter(r["split"] for r in sp.holdout_split(docs, "doc_id", 0.15).collect())
    assert got == {"val": 2, "train": 8}
    docs = spark.range(1000).withColumnRenamed("id", "doc_id")
    assert sp.holdout_split(docs, "doc_id", 0.005).where("split = 'val'").count() == 5


def test_holdout_ignores_partitioning(spark):
    docs = spark.range(500).withColumnRenamed("id", "doc_id")
    a = {r["doc_id"] for r in sp.holdout_split(docs.repartition(1), "doc_id").where("split = 'val'").collect()}
    b = {r["doc_id"] for r in sp.holdout_split(docs.repartition(7), "doc_id").where("split = 'val'").collect()}
    assert a == b and len(a) == 75


def test_split_by_patient_sizes_and_exclusivity(spark):
    recs = spark.createDataFrame([(f"p{i}", i) for i in range(10) for _ in range(3)], "patient string, k int")
    out = sp.split_by_patient(recs)
    per_patient = out.groupBy("patient").agg(F.countDistinct("split").alias("n")).collect()
    assert all(r["n"] == 1 for r in per_patient)
    sizes = Counter(r["split"] for r in out.select("patient", "split").distinct().collect())
    assert sizes == {"train": 7, "val": 1, "test": 2}


def test_seeded_shuffle_is_a_stable_permutation(spark):
    rows = spark.createDataFrame([(i, "train" if i % 3 else "val") for i in range(300)], "id long, split string")
    a = {(r["id"], r["split"]): r["ordinal"] for r in sp.seeded_shuffle(rows.repartition(1)).collect()}
    b = {(r["id"], r["split"]): r["ordinal"] for r in sp.seeded_shuffle(rows.repartition(5)).collect()}
    assert a == b
    for split in ("train", "val"):
        ords = sorted(v for (i, s), v in a.items() if s == split)
        assert ords == list(range(1, len(ords) + 1))
    c = {(r["id"], r["split"]): r["ordinal"] for r in sp.seeded_shuffle(rows, seed=7).collect()}
    assert c != a


def test_global_rank_matches_sorting(spark):
    rows = spark.createDataFrame([(i % 17, f"t{i:04d}") for i in range(400)], "count long, token string")
    ranked = sp.global_rank(rows.repartition(6), [F.col("count").desc(), F.col("token")]).collect()
    want = sorted(((r["count"], r["token"]) for r in ranked), key=lambda x: (-x[0], x[1]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [(r["count"], r["token"]) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, 401))
