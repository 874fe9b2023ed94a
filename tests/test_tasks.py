"""Outcome datasets on hand-built stays, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import duck_for, same_rows
from wardflow.operators import labels as lb
from wardflow.operators import splits as sp
from wardflow.plans import tasks as tk
from wardflow.sources.tables import SCHEMAS, load

DAY = dt.timedelta(days=1)
START = dt.datetime(2130, 1, 1, 12)
# A made-up summary with the sections that an admission note needs.
SUMMARY = ("Chief Complaint:\ncough\n\nHistory of Present Illness:\nfever. The patient died.\n\nMedical History:\nnone\n\n"
           "Hospital Course:\nrested\n\nDischarge Medications:\naspirin")


def admissions(spark, stays):
    """Stays as ``(subject, stay, admitted on day, length in days or None, died)``; each row is repeated."""
    rows = [(i, s, h, START + a * DAY, None if n is None else START + (a + n) * DAY, None, "URGENT", None, None, died)
            for i, (s, h, a, n, died) in enumerate(stays)]
    return spark.createDataFrame(rows * 2, SCHEMAS["admissions"])


def summaries(spark, stays):
    return spark.createDataFrame([(h, s, h, START.date(), None, None, "Discharge summary", "Report", None,
                                   SUMMARY + f" {h}") for s, h, *_ in stays], SCHEMAS["notes"])


@pytest.fixture(scope="module")
def ward(spark):
    stays = [(1, 10, 0, 2, 0), (1, 11, 20, 5, 0), (2, 20, 0, 9, 1), (3, 30, 0, 20, 0), (4, 40, 0, 1, 0), (5, 50, 0, None, 0)]
    splits = spark.createDataFrame([(1, "train"), (1, "train"), (2, "val"), (3, "test"), (3, "val"), (5, "test")],
                                   SCHEMAS["patient_splits"])
    return summaries(spark, stays), admissions(spark, stays), splits


def found(df, column):
    return {(r["id"], r["split"]): r[column] for r in df.collect()}


def test_mortality_task(ward):
    got = tk.mortality_task(*ward)
    assert found(got, "hospital_expire_flag") == {(10, "train"): 0, (11, "train"): 0, (20, "val"): 1, (30, "test"): 0,
                                                  (30, "val"): 0, (50, "test"): 0}
    text = got.first()["text"]
    assert "cough" in text and "rested" not in text and "died" not in text


def test_length_of_stay_task_keeps_survivors_with_a_discharge(ward):
    assert found(tk.length_of_stay_task(*ward), "los_label") == {
        (10, "train"): 0, (11, "train"): 1, (30, "test"): 3, (30, "val"): 3}


def test_readmission_task_reads_the_whole_summary(ward):
    got = tk.readmission_task(*ward)
    assert found(got, "readmitted") == {(10, "train"): 1, (11, "train"): 0, (30, "test"): 0, (30, "val"): 0}
    assert all("rested" in r["text"] for r in got.collect())


def test_code_tasks(spark, ward):
    notes, stays, splits = ward
    facts = spark.createDataFrame([(1, 1, 10, 2, "4019"), (2, 1, 10, 1, "25000"), (3, 1, 10, 3, "4011"), (4, 3, 30, 1, "V4581"),
                                   (5, 1, 11, 1, None)], SCHEMAS["diagnoses"])
    titles = spark.createDataFrame([(1, "diagnosis", "4019", "x", "Hypertension, the")], SCHEMAS["code_titles"])
    groups = tk.code_group_task(notes, stays, facts, splits, "diagnosis")
    assert found(groups, "short_codes") == {(10, "train"): "250,401", (30, "test"): "V458", (30, "val"): "V458"}
    plus = tk.code_hierarchy_task(notes, stays, facts, titles, splits, "diagnosis")
    assert found(plus, "labels")[10, "train"] == "250,2500,401,4011,4019,hypertension"
    procedures = tk.code_group_task(notes, stays, facts.where("icd9_code = '4019'"), splits, "procedure")
    assert found(procedures, "short_codes") == {(10, "train"): "401"}


def test_note_pairs(ward):
    rows = tk.note_pairs(*ward).where("id = 10").collect()
    assert len(rows) == 1 and rows[0]["split"] == "train"
    assert "cough" in rows[0]["text_admission"] and "rested" not in rows[0]["text_admission"]
    assert "rested" in rows[0]["text_discharge"] and "cough" not in rows[0]["text_discharge"]


def test_readmission_bounds(spark):
    second = 1 / 86400
    stays = [(1, 10, 0, 1, 0), (1, 11, 31, 1, 0), (2, 20, 0, 1, 0), (2, 21, 31 + second, 1, 0), (3, 30, 0, 1, 0),
             (3, 31, 1, 60, 1), (4, 40, 5, -3, 0)]
    got = {r["hadm_id"]: r["readmitted"] for r in lb.readmission_label(admissions(spark, stays)).collect()}
    assert got == {10: 1, 11: 0, 20: 0, 21: 0, 30: 0, 31: 0, 40: 0}


def test_readmission_matches_sql(spark, sf001):
    got, want = same_rows(lb.readmission_label(load(spark, sf001, "admissions")), duck_for(sf001),
                          lb.READMISSION_LABEL_SQL)
    assert got == want and any(r[1] for r in got)


def test_patients_take_every_listed_split_once(spark):
    rows = spark.createDataFrame([(1, 10), (2, 20)], "subject_id long, hadm_id long")
    lists = spark.createDataFrame([(1, "val"), (1, "val"), (1, "test"), (3, "train")], SCHEMAS["patient_splits"])
    got = sorted((r["hadm_id"], r["split"]) for r in sp.split_by_patient_lists(rows, lists).collect())
    assert got == [(10, "test"), (10, "val")]
