"""Section extraction, admission notes and phrase scrubbing."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import duck_for, same_rows
from wardflow.functions import text as tx
from wardflow.operators import cohort as ch
from wardflow.operators import sections as sc
from wardflow.sources.tables import load


def one(spark, expr, text):
    return spark.createDataFrame([(text,)], "text string").select(expr.alias("v")).first()["v"]


def test_section_examples(spark):
    text = "Chief Complaint:\nchest\npain\n\nAllergies:\nnone"
    assert one(spark, tx.extract_section(F.col("text"), "chief complaint:"), text) == "chest pain"
    assert one(spark, tx.extract_section(F.col("text"), "allergies:"), text) == ""
    inner = "History of Present Illness:\nfever\n\nSocial History:\nnone"
    assert one(spark, tx.extract_section(F.col("text"), "present illness:"), inner) == "fever"


def test_numbered_heading_does_not_end_a_section(spark):
    text = "Medical History:\na\n\n1. Problems:\nb\n\nAllergies:\nx"
    assert one(spark, tx.extract_section(F.col("text"), "medical history:"), text) == "a  1. Problems: b"


def test_fallback_takes_first_matching_spelling(spark):
    text = "Allergies:\nnuts\n\nAllergy:\n\n\nSocial History:\nx"
    assert one(spark, tx.extract_with_fallback(F.col("text"), ["allergy:", "allergies:"]), text) == ""
    assert one(spark, tx.extract_with_fallback(F.col("text"), ["allergies:", "allergy:"]), text) == "nuts"
    assert one(spark, tx.extract_with_fallback(F.col("text"), ["missing:", "allergies:"]), text) == "nuts"


def test_scrub_example(spark):
    assert one(spark, tx.scrub_outcome_phrases(F.col("text")), "Patient died; the patient died") == "Patient died; the "
    assert one(spark, tx.scrub_outcome_phrases(F.col("text")), "a\ndeceased\nb") == "a\nb"


def test_admission_note_matches_sql(spark, sf001):
    cohort = ch.build_cohort(load(spark, sf001, "notes"), load(spark, sf001, "admissions"))
    got, want = same_rows(sc.admission_note(cohort), duck_for(sf001), sc.admission_note_sql(ch.BUILD_COHORT_SQL))
    assert got == want and got


def test_each_pattern_runs_once_in_the_plan(spark, sf001):
    cohort = ch.build_cohort(load(spark, sf001, "notes"), load(spark, sf001, "admissions"))
    plan = sc.admission_note(cohort)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("chief complaint:") == 1
