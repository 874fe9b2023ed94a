"""Routing of sectioned and span-annotated documents into admission/discharge pairs."""

from __future__ import annotations

from wardflow.functions import text as tx
from wardflow.operators import corpora as cp
from wardflow.sources.tables import SCHEMAS


def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["annotated_docs"])


def ann(begin, length, heading=None, label=None, aspect=None, focus=None):
    return (begin, length, heading, label, aspect, focus)


def test_route_sections_exact_headings(spark):
    df = spark.createDataFrame([
        (1, "s", "x", [("CHIEF COMPLAINT", "pain\nnow"), ("Chief Complaint", "no"), (None, "z"),
                       ("HOSPITAL COURSE", None), ("FINDINGS", "ok ")]),
        (2, "s", "x", [("CHIEF COMPLAINT", "only admission")])], SCHEMAS["transcriptions"])
    rows = cp.route_sections(df).collect()
    assert [(r["doc_id"], r["admission"], r["discharge"]) for r in rows] == [
        (1, "CHIEF COMPLAINT: painnow", "HOSPITAL COURSE:  FINDINGS: ok")]


def test_keyword_routing_examples(spark):
    h = spark.createDataFrame([("2. Follow-up",), ("Differential Diagnosis",), ("Diagnosis and treatment",),
                               ("Clinical Characteristics",), ("[Treatment]",), ("Acknowledgements",)], "h string")
    got = {r["h"]: r["s"] for r in h.select("h", cp.heading_side(cp.clean_heading("h")).alias("s")).collect()}
    assert got == {"2. Follow-up": "discharge", "Differential Diagnosis": "discharge",
                   "Diagnosis and treatment": "admission", "Clinical Characteristics": "admission",
                   "[Treatment]": "discharge", "Acknowledgements": None}


def test_article_pairs(spark):
    text = "Case one [here]. Treated well."
    d = docs(spark, [(1, "article", "t", text, [ann(0, 16, "Case presentation"), ann(17, 100, "Treatment")]),
                     (2, "article", "t", text, [ann(0, 4, "Background features")])])
    rows = cp.article_pairs(d).collect()
    assert [(r["doc_id"], r["admission"], r["discharge"]) for r in rows] == [(1, "Case one here].", "Treated well.")]


def test_label_excerpt_last_span_wins_at_first_place(spark):
    text = "abcdefghij"
    d = docs(spark, [(1, "encyclopedia", "t", text, [
        ann(0, 2, "H1", "disease.symptom"), ann(2, 2, "H2", "disease.symptom"),
        ann(4, 2, "H1", "disease.symptom"), ann(8, 5, None, "disease.cause"), ann(6, 1, None, None)])])
    got = {r["section_label"]: r["excerpt"] for r in cp.label_excerpts(d).collect()}
    assert got == {"disease.symptom": "efcd", "disease.cause": "ij"}


def test_encyclopedia_pairs_sides(spark):
    text = "Fever\r\n  high. Rest  and\tfluids."
    d = docs(spark, [(1, "encyclopedia", "t", text, [
        ann(0, 15, "S", "disease.symptom"), ann(15, 17, "T", "disease.treatment")])])
    r = cp.encyclopedia_pairs(d).first()
    assert (r["admission"], r["discharge"]) == ("Fever high.", "Rest and fluids.")


def test_qa_pairs_cut_leading_question(spark):
    text = "What is flu? A virus. How to treat? Rest."
    d = docs(spark, [(1, "qa", "t", text, [ann(0, 21, aspect="overview", focus="flu"),
                                           ann(22, 19, aspect="treatment", focus="flu"),
                                           ann(0, 3, aspect=None, focus="flu")])])
    r = cp.qa_pairs(d).first()
    assert (r["admission"], r["discharge"]) == ("A virus.", "Rest.")


def test_strip_leading_question_example(spark):
    df = spark.createDataFrame([("What is it? A rash.",), ("A rash. Why?",), ("no capitals?",)], "t string")
    got = [r[0] for r in df.select(tx.strip(tx.strip_leading_question("t"))).collect()]
    assert got == ["A rash.", "A rash. Why?", "no capitals?"]


def test_boilerplate_removed_in_order(spark):
    df = spark.createDataFrame([(1, "See the list below. x", "Additional information is available")],
                               "doc_id long, admission string, discharge string")
    r = cp.remove_boilerplate(df).first()
    assert (r["admission"], r["discharge"]) == (" x", "")


def test_normalize_whitespace_idempotent(spark):
    df = spark.createDataFrame([(1, "c", "t", " a\r\n\tb  c ", [])], SCHEMAS["annotated_docs"])
    once = cp.normalize_whitespace(df)
    assert once.first()["text"] == "a b c"
    assert once.select("doc_id", tx.normalize_whitespace("text").alias("t")).first()["t"] == "a b c"
