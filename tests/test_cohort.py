"""Cohort steps on hand-built notes, and the whole cohort against its DuckDB statement."""

from __future__ import annotations

import datetime as dt

from conftest import duck_for, same_rows
from wardflow.operators import cohort as ch
from wardflow.sources.tables import SCHEMAS, load

D = dt.date


def notes_df(spark, rows):
    cols = ["row_id", "subject_id", "hadm_id", "chartdate", "category", "description", "text"]
    full = [dict(zip(cols, r)) for r in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS["notes"].fields) for r in full],
                                 SCHEMAS["notes"])


def adm_df(spark, rows):
    schema = SCHEMAS["admissions"]
    return spark.createDataFrame([(i, s, h, dt.datetime(2130, 1, 1), None, None, t, None, None, 0)
                                  for i, (s, h, t) in enumerate(rows)], schema)


def test_newborn_rule_is_exact(spark):
    adm = adm_df(spark, [(1, 10, "NEWBORN"), (2, 11, "Newborn"), (3, 12, None), (4, 13, "NEWBORN ")])
    notes = notes_df(spark, [(i, 1, h, D(2130, 1, 1), "Discharge summary", "Report", "t")
                             for i, h in enumerate([10, 11, 12, 13, None, 99])])
    kept = sorted(r["hadm_id"] for r in ch.exclude_newborns(notes, adm).collect())
    assert kept == [11, 12, 13]


def test_discharge_category_is_exact(spark):
    notes = notes_df(spark, [(1, 1, 1, None, "Discharge summary", "Report", "a"),
                             (2, 1, 1, None, "Discharge Summary", "Report", "b"),
                             (3, 1, 1, None, "Discharge summary ", "Report", "c"),
                             (4, 1, None, None, "Discharge summary", "Report", "d"),
                             (5, 1, 1, None, "Discharge summary", "Report", None)])
    assert [r["row_id"] for r in ch.discharge_summaries(notes).collect()] == [1]


def test_dedupe_keeps_latest_with_null_date_latest(spark):
    notes = notes_df(spark, [(1, 1, 1, D(2130, 1, 1), "Discharge summary", "Report", "same"),
                             (2, 2, 2, None, "Discharge summary", "Report", "same"),
                             (3, 3, 3, D(2131, 1, 1), "Discharge summary", "Report", "same"),
                             (4, 1, 1, D(2130, 1, 1), "Discharge summary", "Report", "other"),
                             (5, 1, 1, D(2130, 1, 1), "Discharge summary", "Report", "other")])
    kept = {r["text"]: r["row_id"] for r in ch.dedupe_latest_text(ch.discharge_summaries(notes)).collect()}
    assert kept == {"same": 2, "other": 5}


def test_cohort_merges_in_date_order_and_needs_a_report(spark):
    adm = adm_df(spark, [(1, 1, "EMERGENCY"), (2, 2, "ELECTIVE")])
    notes = notes_df(spark, [(1, 1, 1, D(2130, 1, 3), "Discharge summary", "Addendum", "late add\n"),
                             (2, 1, 1, D(2130, 1, 1), "Discharge summary", "Report", "  first "),
                             (3, 1, 1, None, "Discharge summary", "Addendum", "undated"),
                             (4, 2, 2, D(2130, 1, 1), "Discharge summary", "Addendum", "only addendum")])
    rows = ch.build_cohort(notes, adm).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["hadm_id"], r["row_id"], r["chartdate"]) == (1, 2, D(2130, 1, 1))
    assert r["text"] == "first \n\nlate add\n\n\nundated"


def test_cohort_matches_sql(spark, sf001):
    got, want = same_rows(ch.build_cohort(load(spark, sf001, "notes"), load(spark, sf001, "admissions")),
                          duck_for(sf001), ch.BUILD_COHORT_SQL)
    assert got == want and got


def test_cohort_on_odd_tables(spark, odd):
    got, want = same_rows(ch.build_cohort(load(spark, odd, "notes"), load(spark, odd, "admissions")),
                          duck_for(odd), ch.BUILD_COHORT_SQL)
    assert got == want
