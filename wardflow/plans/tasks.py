"""Outcome-prediction datasets built from the cohort.

Every builder returns ``id, text, <label>, split`` rows: the stay id, its
admission-time text (or the full summary), the label and each split its
patient is listed under.  Writing them out is a separate step
(``wardflow.sources.task_files``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import scrub_outcome_phrases
from wardflow.operators import cohort as ch
from wardflow.operators import labels as lb
from wardflow.operators import sections as sc
from wardflow.operators.splits import split_by_patient_lists


def task_texts(notes: DataFrame, admissions: DataFrame, admission_only: bool = True) -> DataFrame:
    """Per kept stay: ``hadm_id, subject_id, text`` (admission sections or the whole summary)."""
    cohort = ch.build_cohort(notes, admissions)
    if admission_only:
        return sc.admission_note(cohort).select("hadm_id", "subject_id", "text")
    return cohort.select("hadm_id", "subject_id", "text")


def mortality_task(notes: DataFrame, admissions: DataFrame, patient_splits: DataFrame,
                   admission_only: bool = True) -> DataFrame:
    """In-hospital mortality: text with death statements scrubbed, flag, split."""
    texts = task_texts(notes, admissions, admission_only)
    labelled = lb.with_death_flag(texts, admissions)
    return (split_by_patient_lists(labelled, patient_splits)
            .select(F.col("hadm_id").alias("id"), scrub_outcome_phrases("text").alias("text"),
                    "hospital_expire_flag", "split"))


def length_of_stay_task(notes: DataFrame, admissions: DataFrame, patient_splits: DataFrame,
                        admission_only: bool = True) -> DataFrame:
    """Length of stay of surviving stays in four classes."""
    texts = task_texts(notes, admissions, admission_only)
    survivors = lb.with_death_flag(texts, admissions).where(F.col("hospital_expire_flag") == 0)
    los = lb.length_of_stay_label(admissions).select("hadm_id", "los_label")
    labelled = survivors.join(los, "hadm_id")
    return (split_by_patient_lists(labelled, patient_splits)
            .select(F.col("hadm_id").alias("id"), "text", "los_label", "split"))


def readmission_task(notes: DataFrame, admissions: DataFrame, patient_splits: DataFrame) -> DataFrame:
    """Return within 30 days of discharge, told from the whole summary of surviving stays."""
    texts = task_texts(notes, admissions, admission_only=False)
    survivors = lb.with_death_flag(texts, admissions).where(F.col("hospital_expire_flag") == 0)
    labelled = survivors.join(lb.readmission_label(admissions), "hadm_id")
    return (split_by_patient_lists(labelled, patient_splits)
            .select(F.col("hadm_id").alias("id"), "text", "readmitted", "split"))


def code_group_task(notes: DataFrame, admissions: DataFrame, facts: DataFrame, patient_splits: DataFrame,
                    kind: str, admission_only: bool = True) -> DataFrame:
    """Distinct grouped codes of each stay (diagnoses or procedures), comma-joined."""
    texts = task_texts(notes, admissions, admission_only)
    sets = lb.code_sets(facts, kind).select("hadm_id", "short_codes")
    labelled = texts.join(sets, "hadm_id")
    return (split_by_patient_lists(labelled, patient_splits)
            .select(F.col("hadm_id").alias("id"), "text", "short_codes", "split"))


def code_hierarchy_task(notes: DataFrame, admissions: DataFrame, facts: DataFrame, code_titles: DataFrame,
                        patient_splits: DataFrame, kind: str, admission_only: bool = True) -> DataFrame:
    """Sorted union of short codes, long codes and title words of each stay, comma-joined."""
    texts = task_texts(notes, admissions, admission_only)
    labels = lb.hierarchy_labels(facts, code_titles, kind)
    labelled = texts.join(labels, "hadm_id").withColumn("labels", F.array_join("labels", ","))
    return (split_by_patient_lists(labelled, patient_splits)
            .select(F.col("hadm_id").alias("id"), "text", "labels", "split"))


def note_pairs(notes: DataFrame, admissions: DataFrame, patient_splits: DataFrame) -> DataFrame:
    """Admission-time and discharge-time sides of each stay's summary, in its patient's splits."""
    cohort = ch.build_cohort(notes, admissions)
    pairs = sc.admission_discharge_texts(cohort)
    return (split_by_patient_lists(pairs, patient_splits)
            .select(F.col("hadm_id").alias("id"), "text_admission", "text_discharge", "split"))


def hierarchy_vocabulary(task_rows: DataFrame) -> DataFrame:
    """Sorted distinct labels of the kept stays, with their positions."""
    labels = (task_rows.select(F.explode(F.split("labels", ",")).alias("label")).where(F.col("label") != "")
              .distinct())
    return labels.select("label", F.col("label").alias("position"))
