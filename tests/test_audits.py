"""Note validation reasons and approximate profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardflow.operators import audits as au
from wardflow.sources.tables import SCHEMAS, load


def test_first_failing_reason(spark):
    n = SCHEMAS["notes"]
    d = dt.date(2130, 1, 1)

    def note(i, h, cat, text):
        return (i, 1, h, d, None, None, cat, "Report", None, text)
    rows = [note(1, 1, "Discharge summary", None), note(2, None, "Discharge summary", "t"),
            note(3, 99, "Discharge summary", "t"), note(4, 1, "discharge summary ", "t"),
            note(5, 1, "Discharge summary", "t"), note(5, 1, "Discharge summary", "t"),
            note(5, 1, "Discharge summary", "t"), note(6, None, "Nursing", None), note(6, None, "Nursing", None),
            note(7, 1, "Discharge summary", "ok")]
    notes = spark.createDataFrame(rows, n)
    adm = spark.createDataFrame([(1, 1, 1, dt.datetime(2130, 1, 1), None, None, "E", None, None, 0)],
                                SCHEMAS["admissions"])
    got = sorted((r["row_id"], r["reason"]) for r in au.notes_validation(notes, adm).collect())
    assert got == [(1, "null_text"), (2, "no_stay"), (3, "unknown_stay"), (4, "category_variant"),
                   (5, "repeated_row"), (5, "repeated_row"), (6, "null_text"), (6, "null_text")]


def test_approximate_profiles_within_bounds(spark, sf001):
    diag = load(spark, sf001, "diagnoses")
    approx = {r["short_code"]: (r["patients"], r["rows"]) for r in au.code_patient_counts_approx(diag).collect()}
    from wardflow.functions.codes import diagnosis_short
    exact = (diag.where(F.col("icd9_code").isNotNull())
             .groupBy(diagnosis_short(F.col("icd9_code")).alias("c"))
             .agg(F.countDistinct("subject_id").alias("p"), F.count(F.lit(1)).alias("n")).collect())
    for r in exact:
        p, n = approx[r["c"]]
        assert n == r["n"] and abs(p - r["p"]) <= max(10, 0.05 * r["p"])
    notes = load(spark, sf001, "notes")
    q = {r["category"]: r for r in au.note_length_quantiles(notes).collect()}
    lengths = {}
    for r in notes.where(F.col("text").isNotNull()).select("category", F.length("text").alias("l")).collect():
        lengths.setdefault(r["category"], []).append(r["l"])
    for cat, ls in lengths.items():
        ls.sort()
        for name, frac in (("p25", 0.25), ("p50", 0.5), ("p99", 0.99)):
            v = q[cat][name]
            below = sum(1 for x in ls if x < v)
            upto = sum(1 for x in ls if x <= v)
            target = frac * len(ls)
            assert below - 0.01 * len(ls) - 1 <= target <= upto + 0.01 * len(ls) + 1


def test_funnel_step_and_label_shares_by_hand(spark):
    rows = spark.createDataFrame([(1, "train", "401,250,401"), (2, "train", "401"), (3, "val", "250"), (3, "val", None)],
                                 "id long, split string, codes string")
    assert tuple(au.count_step(2, "kept", rows, "id").first()) == (2, "kept", 4, 3)
    # A code twice in one example counts once; examples without codes still count in the total.
    found = sorted(tuple(r) for r in au.label_distribution(rows, "codes_task", "codes", multi=True).collect())
    assert found == [("codes_task", "train", "250", 1, 0.5), ("codes_task", "train", "401", 2, 1.0),
                     ("codes_task", "val", "250", 1, 0.5)]
