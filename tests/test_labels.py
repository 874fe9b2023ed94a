"""Length of stay, code grouping, code sets, title words and vocabularies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardflow.functions import codes
from wardflow.operators import labels as lb
from wardflow.sources.tables import SCHEMAS


def test_length_of_stay_rounding_and_classes(spark):
    start = dt.datetime(2130, 1, 1)
    secs = [263520, 263521, 609120, 1213920, -5000, 1213921 + 4000]
    rows = [(i, 1, i, start, start + dt.timedelta(seconds=s), None, "E", None, None, 0) for i, s in enumerate(secs)]
    rows.append((9, 1, 9, start, None, None, "E", None, None, 0))
    adm = spark.createDataFrame(rows, SCHEMAS["admissions"])
    got = {r["hadm_id"]: (r["days"], r["los_label"]) for r in lb.length_of_stay_label(adm).collect()}
    assert got == {0: (3.0, 0), 1: (3.1, 1), 2: (7.0, 1), 3: (14.0, 2), 4: (-0.1, 0), 5: (14.1, 3)}


def test_code_truncation_examples(spark):
    df = spark.createDataFrame([("41401",), ("V4581",), ("E8782",), ("12",)], "c string")
    got = [(r[0], r[1]) for r in df.select(codes.diagnosis_short(F.col("c")), codes.diagnosis_long(F.col("c")))
           .collect()]
    assert got == [("414", "4140"), ("V458", "V4581"), ("E878", "E8782"), ("12", "12")]
    proc = spark.createDataFrame([("0040",)], "c string").select(codes.procedure_short(F.col("c")),
                                                                   codes.procedure_long(F.col("c"))).first()
    assert tuple(proc) == ("004", "0040")


def test_code_sets_first_seen_order(spark):
    facts = spark.createDataFrame([(1, 1, 1, 2, "4011"), (2, 1, 1, 1, "2500"), (3, 1, 1, None, "V101"),
                                   (4, 1, 1, 3, "4019"), (5, 1, 1, 4, None), (6, 1, 2, None, None)],
                                  SCHEMAS["diagnoses"])
    rows = lb.code_sets(facts).collect()
    assert [(r["hadm_id"], r["short_codes"], r["n_codes"]) for r in rows] == [(1, "250,401,V101", 3)]


def test_title_words_example(spark):
    titles = spark.createDataFrame([(1, "diagnosis", "7071", "x", "Non-healing wound of the foot"),
                                    (2, "diagnosis", "0010", "x", "Cholera due to vibrio Émile, the WOUND")],
                                   SCHEMAS["code_titles"])
    got = {r["icd9_code"]: r["words"] for r in lb.title_words(titles).collect()}
    assert got["7071"] == ["nonhealing", "wound", "foot"]
    assert got["0010"] == ["cholera", "due", "vibrio", "émile", "wound"]


def test_hierarchy_labels_sorted_union(spark):
    facts = spark.createDataFrame([(1, 1, 1, 1, "7071"), (2, 1, 1, 2, "V4581")], SCHEMAS["diagnoses"])
    titles = spark.createDataFrame([(1, "diagnosis", "7071", "x", "Wound of foot")], SCHEMAS["code_titles"])
    got = lb.hierarchy_labels(facts, titles).first()["labels"]
    assert got == ["707", "7071", "V458", "V4581", "foot", "wound"]


def test_label_vocabulary_positions(spark):
    facts = spark.createDataFrame([(5, 1, 1, 1, "4011"), (2, 1, 1, 1, "2500"), (9, 1, 1, 1, "4019"),
                                   (2, 1, 1, 1, "2500")], SCHEMAS["diagnoses"])
    got = [(r["short_code"], r["position"]) for r in lb.label_vocabulary(facts).orderBy("position").collect()]
    assert got == [("250", 1), ("401", 2)]


def test_length_of_stay_ignores_clock_changes(spark):
    stays = spark.sql("select 1L hadm_id, timestamp_ntz'2130-03-10 20:00:00' admittime, "
                      "timestamp_ntz'2130-03-10 20:00:00' + interval 265000 seconds dischtime")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row = lb.length_of_stay_label(stays).first()
            assert (row["days"], row["los_label"]) == (3.1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_multi_hot_with_a_large_vocabulary(spark):
    vocabulary = spark.range(25_000).selectExpr("format_string('%05d', id) label", "cast(id + 1 as int) position")
    rows = spark.createDataFrame([(1, "train", "00000,24999,other"), (2, "test", "")], "id int, split string, short_codes string")
    got = {r["id"]: r["indicators"] for r in lb.multi_hot(rows, vocabulary).collect()}
    assert len(got[1]) == len(got[2]) == 25_000
    assert [i for i, v in enumerate(got[1]) if v] == [0, 24_999] and sum(got[2]) == 0
