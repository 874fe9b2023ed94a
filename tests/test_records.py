"""XML records, heading spans and labelled sentences."""

from __future__ import annotations

from wardflow.operators import records as rc
from wardflow.sources.tables import SCHEMAS

# A made-up record file for the test.
GOOD = ('<?xml version="1.0"?>\n<Root>\n<TEXT><![CDATA[\n\nChief Complaint: cough\n--- BP 130 --- ok\n'
        'Plan: rest]]></TEXT>\n<TAGS>\n<CAD time="before DCT"/>\n<MEDICATION time="during DCT"/>\n'
        '<DIABETES time="continuing"/>\n<OBESE/>\n<HYPERTENSION time="after DCT"/>\n</TAGS>\n</Root>\n')
BAD = '<Root><TEXT>open</Root>'


def records(spark):
    return spark.createDataFrame([("s1/101-01.xml", "s1", "101-01.xml", GOOD), ("s1/102-01.xml", "s1", "102-01.xml", BAD)],
                                 SCHEMAS["record_files"])


def test_xml_records_and_quarantine(spark):
    parsed = {r["id"]: r for r in rc.parse_records(records(spark)).collect()}
    assert parsed["102-01"]["error"] is not None
    good = parsed["101-01"]
    assert good["note"].startswith("\n\nChief Complaint")
    assert [(t["tag"], t["time"]) for t in good["tags"]] == [
        ("CAD", "before DCT"), ("MEDICATION", "during DCT"), ("DIABETES", "continuing"), ("OBESE", None),
        ("HYPERTENSION", "after DCT")]


def test_risk_factor_labels(spark):
    from wardflow.operators.labels import risk_factor_labels
    rows = risk_factor_labels(rc.read_xml_records(records(spark))).collect()
    assert [(r["id"], r["labels"]) for r in rows] == [("101-01", ["401", "414"])]


def lines(spark, rows):
    return spark.createDataFrame([("s1", f, i, line) for i, (f, line) in enumerate(rows)], SCHEMAS["heading_spans"])


def test_heading_lines_and_normalization(spark):
    df = lines(spark, [("101-01.txt", "T1\tHeader 2 18\tChief Complaint:"), ("101-01.txt", "T2 Header x 9 Hx"),
                       ("101-01.txt", "T3\tHeader 43 48\tPlan"), ("101-01.txt", "T4 Header 50"),
                       ("101-01.txt", "T5\tHeader  60   63  Soc   Hx:")])
    spans = rc.read_heading_spans(df)
    assert spans.count() == 3
    norm = {r["span_start"]: r["new_heading"] for r in rc.normalize_headings(spans).collect()}
    assert norm == {2: "chief complaint", 43: "plan", 60: "social history"}


def test_section_bounds_and_bodies(spark):
    df = lines(spark, [("101-01.txt", "T1\tHeader 2 18\tChief Complaint:"),
                       ("101-01.txt", "T3\tHeader 43 48\tPlan:")])
    spans = rc.section_spans(rc.read_heading_spans(df))
    bounds = {r["span_start"]: (r["sec_start"], r["sec_end"]) for r in spans.collect()}
    assert bounds == {2: (19, 42), 43: (49, -1)}
    bodies = {r["span_start"]: r["body"] for r in rc.slice_sections(spans, rc.read_xml_records(records(spark)))
              .collect()}
    assert bodies == {2: "cough BP 130 ok", 43: "rest"}


def test_sentence_pairs(spark):
    rows = [("s1", "101-01.txt", 2, "chief complaint", "Cough. "), ("s1", "101-01.txt", 1, "chief complaint", "Fever. "),
            ("s1", "101-01.txt", 1, "chief complaint", "Fever. "), ("s1", "101-01.txt", 3, "hospital course", "Ok."),
            ("s1", "101-01.txt", None, "interval history", "Late."), ("s1", "102-01.txt", 1, "labs", "x"),
            ("s1", "101-01.txt", 4, "unknown", "skip")]
    df = spark.createDataFrame(rows, SCHEMAS["sentence_labels"])
    got = [(r["id"], r["admission"], r["discharge"]) for r in rc.sentence_pairs(df).collect()]
    assert got == [("101-01", "CHIEF COMPLAINT: fever. cough.  INTERVAL HISTORY: late.",
                    "HOSPITAL COURSE: ok. INTERVAL HISTORY: late.")]


def test_declared_encoding_does_not_change_the_text(spark):
    # A made-up record that declares another encoding than the column's.
    text = '<?xml version="1.0" encoding="ISO-8859-1"?><Root><TEXT>café</TEXT><TAGS/></Root>'
    df = spark.createDataFrame([("s1", "1-1.xml", text)], "set_name string, file_name string, content string")
    assert rc.parse_records(df).first()["note"] == "café"


def test_span_notes_and_pairs(spark):
    rows = [("101-01.txt", 40, "present illness", "cough"), ("101-01.txt", 2, "chief complaint", "fever"),
            ("101-01.txt", 90, "plan", "rest"), ("101-01.txt", 60, "weather", "rain"),
            ("102-01.txt", 5, "allergies", "none"), ("102-01.txt", 9, "plan", "walk"),
            ("103-01.txt", 5, "chief complaint", "pain")]
    sections = spark.createDataFrame([("s1", *r) for r in rows],
                                     "set_name string, file_name string, span_start int, new_heading string, body string")
    admission, required = ["chief complaint", "present illness", "allergies"], ["CHIEF COMPLAINT", "PRESENT ILLNESS"]
    notes = rc.span_admission_notes(sections, admission, required).collect()
    # The second record has none of the required sections.
    assert sorted(tuple(r) for r in notes) == [
        ("s1", "101-01", "101", "CHIEF COMPLAINT: fever\n\nPRESENT ILLNESS: cough"), ("s1", "103-01", "103", "CHIEF COMPLAINT: pain")]
    pairs = rc.span_pairs(sections, admission, ["plan"], required).collect()
    assert [tuple(r) for r in pairs] == [
        ("s1", "101-01", "101", "CHIEF COMPLAINT: fever\n\nPRESENT ILLNESS: cough", "PLAN: rest")]


def test_risk_factor_task(spark):
    rows = [("101-01.xml", 2, "chief complaint", "b"), ("101-01.xml", 1, "chief complaint", "a"),
            ("101-01.xml", 1, "chief complaint", "a"), ("101-01.xml", None, "allergies", "z"),
            ("101-01.xml", 3, "allergies", None), ("101-01.xml", 0, "hospital course", "no"),
            ("102-01.xml", 1, "chief complaint", "unread file")]
    sentences = spark.createDataFrame([("s1", *r) for r in rows], SCHEMAS["sentence_labels"])
    found = rc.risk_factor_task(sentences, rc.read_xml_records(records(spark))).collect()
    # Medication and tags without a known time do not count; the second file cannot be parsed.
    assert [r.asDict() for r in found] == [{"set_name": "s1", "patient_id": "101-01", "text": "a b z", "labels": "401,414"}]
