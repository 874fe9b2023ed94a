"""Cohort selection: one deduplicated discharge-summary text per hospital stay.

The steps run in a fixed order because each changes what the next sees:
newborn stays are excluded, discharge summaries kept, identical texts
deduplicated across all patients (the latest copy wins), and the remaining
summaries of a stay merged in date order with the ids of its latest report.

Shuffles: the newborn filter is a semi-join on ``hadm_id`` (adaptive
execution broadcasts the stay list once it is measured small); deduplication
groups by a SHA-256 digest of the text with map-side partial aggregation, so a
text copied many times collapses before the shuffle; merging groups by
``hadm_id``.  A stay holds a handful of summaries, so per-stay arrays stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import UNICODE_WHITESPACE, strip

DISCHARGE_CATEGORY = "Discharge summary"
NEWBORN = "NEWBORN"
REPORT = "Report"

NOTE_COLUMNS = ["row_id", "subject_id", "hadm_id", "chartdate", "category", "description", "text"]
SUMMARY_COLUMNS = ["row_id", "subject_id", "hadm_id", "chartdate", "description", "text"]


def _latest_order() -> Column:
    """Sort key where a null date counts as the latest, then the larger row_id."""
    return F.struct(F.col("chartdate").isNull().alias("undated"), F.col("chartdate"), F.col("row_id"))


def exclude_newborns(notes: DataFrame, admissions: DataFrame) -> DataFrame:
    """Notes of a known stay whose admission type is not exactly ``NEWBORN``.

    A null type passes; ``Newborn`` and ``NEWBORN `` pass too (exact match).
    Repeated notes stay repeated.
    """
    stays = (admissions
             .where(~F.col("admission_type").eqNullSafe(F.lit(NEWBORN)))
             .select("hadm_id"))
    return notes.join(stays, "hadm_id", "left_semi").select(*NOTE_COLUMNS)


def discharge_summaries(notes: DataFrame) -> DataFrame:
    """Notes with text, a stay id and category exactly ``Discharge summary``."""
    return (notes
            .where((F.col("category") == DISCHARGE_CATEGORY)
                   & F.col("text").isNotNull() & F.col("hadm_id").isNotNull())
            .select(*SUMMARY_COLUMNS))


def dedupe_latest_text(summaries: DataFrame) -> DataFrame:
    """Keep one row per identical text: the latest date (null latest), then the larger row_id.

    Texts are compared by their SHA-256 digest, so the grouping key is 32
    bytes however long the note; partial aggregation keeps one row per digest
    per map task before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in SUMMARY_COLUMNS])
    return (summaries
            .groupBy(F.sha2(F.col("text"), 256).alias("text_key"))
            .agg(F.max_by(row, _latest_order()).alias("kept"))
            .select("kept.*"))


def _merged_texts(kept: DataFrame) -> DataFrame:
    """Per stay, its texts in date order (nulls last, then row_id), with the latest report."""
    entry = F.struct(F.col("chartdate").isNull().alias("undated"), F.col("chartdate"), F.col("row_id"),
                     F.col("text"))
    report = F.struct(F.col("row_id"), F.col("subject_id"), F.col("chartdate"))
    report_order = F.when(F.col("description") == REPORT, _latest_order())
    return (kept
            .groupBy("hadm_id")
            .agg(F.array_sort(F.collect_list(entry)).alias("entries"),
                 F.max_by(report, report_order).alias("report")))


def merge_addenda(kept: DataFrame) -> DataFrame:
    """One row per stay: its kept texts joined by a blank line, in date order."""
    return (_merged_texts(kept)
            .select("hadm_id",
                    F.size("entries").cast("bigint").alias("n_notes"),
                    F.array_join(F.transform("entries", lambda e: e["text"]), "\n\n").alias("text")))


def latest_report(kept: DataFrame) -> DataFrame:
    """Per stay, the ids and date of its last note described as ``Report``."""
    order = _latest_order()
    return (kept
            .where(F.col("description") == REPORT)
            .groupBy("hadm_id")
            .agg(F.max_by(F.struct("row_id", "subject_id", "chartdate"), order).alias("r"))
            .select("hadm_id", "r.row_id", "r.subject_id", "r.chartdate"))


def build_cohort(notes: DataFrame, admissions: DataFrame) -> DataFrame:
    """One summary text per non-newborn stay, addenda merged, ids of its latest report.

    Stays with addenda only are dropped; the merged text is stripped of edge
    Unicode white space and otherwise unchanged.
    """
    return cohort_from_kept(dedupe_latest_text(discharge_summaries(exclude_newborns(notes, admissions))))


def cohort_from_kept(kept: DataFrame) -> DataFrame:
    """Cohort rows of the stays of deduplicated summaries ``kept``."""
    merged = _merged_texts(kept)
    return (merged
            .where(F.col("report").isNotNull() & F.col("report.subject_id").isNotNull())
            .select("hadm_id",
                    F.col("report.row_id").alias("row_id"),
                    F.col("report.subject_id").alias("subject_id"),
                    F.col("report.chartdate").alias("chartdate"),
                    strip(F.array_join(F.transform("entries", lambda e: e["text"]), "\n\n")).alias("text")))


_WS_SQL = UNICODE_WHITESPACE.replace("'", "''")

# DuckDB statement of the cohort over views named after the tables.
BUILD_COHORT_SQL = f"""
WITH stays AS (
  SELECT DISTINCT hadm_id FROM admissions WHERE admission_type IS DISTINCT FROM 'NEWBORN'
), cand AS (
  SELECT row_id, subject_id, hadm_id, chartdate, description, text FROM notes
  WHERE category = 'Discharge summary' AND text IS NOT NULL AND hadm_id IN (SELECT hadm_id FROM stays)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY text
           ORDER BY chartdate IS NULL DESC, chartdate DESC, row_id DESC) AS rn
  FROM cand
), kept AS (SELECT * FROM ranked WHERE rn = 1),
merged AS (
  SELECT hadm_id, string_agg(text, chr(10) || chr(10) ORDER BY chartdate ASC NULLS LAST, row_id) AS text
  FROM kept GROUP BY hadm_id
), report AS (
  SELECT hadm_id, row_id, subject_id, chartdate,
         row_number() OVER (PARTITION BY hadm_id ORDER BY chartdate IS NULL DESC, chartdate DESC,
                            row_id DESC) AS rn
  FROM kept WHERE description = 'Report'
)
SELECT m.hadm_id, r.row_id, r.subject_id, r.chartdate, trim(m.text, '{_WS_SQL}') AS text
FROM merged m JOIN report r ON r.hadm_id = m.hadm_id AND r.rn = 1
"""

EXCLUDE_NEWBORNS_SQL = """
SELECT row_id, subject_id, hadm_id, chartdate, category, description, text FROM notes
WHERE hadm_id IN (SELECT hadm_id FROM admissions WHERE admission_type IS DISTINCT FROM 'NEWBORN')
"""

DISCHARGE_SUMMARIES_SQL = """
SELECT row_id, subject_id, hadm_id, chartdate, description, text FROM notes
WHERE category = 'Discharge summary' AND text IS NOT NULL AND hadm_id IS NOT NULL
"""

DEDUPE_LATEST_TEXT_SQL = """
SELECT row_id, subject_id, hadm_id, chartdate, description, text FROM (
  SELECT *, row_number() OVER (PARTITION BY text
           ORDER BY chartdate IS NULL DESC, chartdate DESC, row_id DESC) AS rn
  FROM notes WHERE category = 'Discharge summary' AND text IS NOT NULL AND hadm_id IS NOT NULL
) WHERE rn = 1
"""

MERGE_ADDENDA_SQL = f"""
WITH kept AS ({DEDUPE_LATEST_TEXT_SQL})
SELECT hadm_id, count(*) AS n_notes,
       string_agg(text, chr(10) || chr(10) ORDER BY chartdate ASC NULLS LAST, row_id) AS text
FROM kept GROUP BY hadm_id
"""

LATEST_REPORT_SQL = f"""
WITH kept AS ({DEDUPE_LATEST_TEXT_SQL})
SELECT hadm_id, row_id, subject_id, chartdate FROM (
  SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY chartdate IS NULL DESC, chartdate DESC,
                               row_id DESC) AS rn
  FROM kept WHERE description = 'Report'
) WHERE rn = 1
"""
