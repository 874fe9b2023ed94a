"""Physical plans: no Cartesian products or nested-loop joins, Python only where intended, pruned scans."""

from __future__ import annotations

import pytest

from wardflow.operators import cohort as ch
from wardflow.operators import corpora as cp
from wardflow.operators import labels as lb
from wardflow.operators import metrics as mt
from wardflow.operators import samples as sm
from wardflow.plans import tasks as tk
from wardflow.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def plans(t):
    return {
        "cohort": ch.build_cohort(t.notes, t.admissions),
        "mortality": tk.mortality_task(t.notes, t.admissions, t.patient_splits),
        "diagnosis": tk.code_hierarchy_task(t.notes, t.admissions, t.diagnoses, t.code_titles, t.patient_splits,
                                            "diagnosis"),
        "labels": lb.hierarchy_labels(t.diagnoses, t.code_titles),
        "metrics": mt.evaluate(t.predictions),
        "articles": cp.article_pairs(t.annotated_docs),
        "chunks": sm.aligned_chunk_pairs(sm.chunk_counts(cp.route_sections(t.transcriptions))),
    }


def test_no_cartesian_or_nested_loop(t):
    for name, df in plans(t).items():
        p = plan_of(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, name


def test_no_python_in_sql_only_plans(t):
    for name, df in plans(t).items():
        p = plan_of(df)
        assert "EvalPython" not in p and "MapInPandas" not in p, name


def test_cohort_scan_is_pruned_and_filtered(t):
    p = plan_of(ch.build_cohort(t.notes, t.admissions))
    assert "storetime" not in p and "cgid" not in p
    assert "EqualTo(category,Discharge summary)" in p
