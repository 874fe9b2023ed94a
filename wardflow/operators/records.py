"""XML patient records: notes, risk-factor tags, heading spans and labelled sentences.

A record file holds the note (the root's first child) and risk-factor tags
(the root's second child).  Heading span files locate section headings in
the note by code point; labelled sentences carry a predicted section each.
Both are turned into per-record admission and discharge texts.

Shuffles: heading spans and sentences are keyed by ``(set_name, file)``;
the per-file window and the per-file ordered concatenation share that
clustering, and the join to the parsed records is on the same key.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions import text as tx

# Headings (normalized, lower case) whose sections describe the patient at admission.
SPAN_ADMISSION = (
    "chief complaint", "physical examination", "impression", "history of present illness",
    "past medical history", "allergies", "review of systems", "family history", "social history",
    "reason for visit", "past surgical history", "current medications",
    "social history and family history", "medications on admission", "major problems", "history",
    "past medical history and social history",
    "narrative history", "reason for consult", "changes to allergies", "attending note",
    "therapy rendered course in ed", "chief complaint and history of present illness",
    "transfer medications", "interim history", "reason for admission", "other problems",
    "labs on admission", "present illness", "medications", "problems", "interval history", "habits",
    "medications at home",
)
# Headings whose sections are written at or after discharge.
SPAN_DISCHARGE = (
    "assessment and plan", "impression and plan", "lab data", "plan", "assessment",
    "emergency department course", "vital signs", "interval history", "final diagnosis",
    "diagnosis", "disposition including condition upon discharge", "disposition",
    "laboratory evaluation", "recommendations", "health maintenance", "radiology", "procedures",
    "medications at home", "change in therapies and renewals",
    "medications confirmed", "imaging", "radiology", "results", "changes to medications this visit",
    "note", "findings", "perceptor note", "primary diagnosis", "consultations including pcp",
    "allergies adverse reactions", "assessment and recommendations", "appointments",
    "review comments", "condition on discharge", "secondary diagnosis", "dispo",
    "medical decision making plan", "final diagnoses",
)
# Rendered blocks of which one must appear in an admission text for the record to be kept.
SPAN_ADMISSION_MANDATORY = (
    "CHIEF COMPLAINT: ", "IMPRESSION: ", "HISTORY OF PRESENT ILLNESS: ", "PAST MEDICAL HISTORY: ",
    "REASON FOR VISIT: ", "MAJOR PROBLEMS: ", "HISTORY: ",
    "PAST MEDICAL HISTORY AND SOCIAL HISTORY: ", "NARRATIVE HISTORY: ", "REASON FOR CONSULT: ",
    "ATTENDING NOTE: ", "CHIEF COMPLAINT AND HISTORY OF PRESENT ILLNESS: ",
    "REASON FOR ADMISSION: ", "PRESENT ILLNESS: ",
)

# Short heading forms and the heading each stands for.
HEADING_ALIASES = {
    "hx": "history",
    "soc hx": "social history",
    "fhx": "family history",
    "meds": "medications",
    "pmh": "past medical history",
    "hpi": "history of present illness",
}

# Predicted sentence sections of the admission side, in rendering order.
SENTENCE_ADMISSION = (
    "chief complaint", "history of present illness", "past medical history", "medications at home",
    "interval history", "allergies", "social history", "family history", "review of systems",
    "physical examination", "admission medications",
)
# Predicted sentence sections of the discharge side, in rendering order.
SENTENCE_DISCHARGE = (
    "hospital course", "discharge medications", "assessment and plan", "impression", "labs", "follow up",
    "plan", "medications at home", "interval history",
)
# Sentence sections that make up a record's admission text for risk-factor labelling.
RISK_FACTOR_SECTIONS = (
    "chief complaint", "history of present illness", "past medical history", "medications at home",
    "allergies", "social history", "family history", "review of systems", "physical examination",
)

# Characters blanked in headings: '#' through '=' (digits included) and a few more.
_HEADING_NOISE = r'[#-=">?_|/*]'
# Rulers: runs of three or more dashes, stars or underscores.
_RULER = r"[-*_]{3,}"

RECORD_SCHEMA = T.StructType([
    T.StructField("set_name", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StructType([T.StructField("tag", T.StringType()),
                                                    T.StructField("time", T.StringType())]))),
    T.StructField("error", T.StringType()),
])


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parse each record file of a batch; a file that is not well-formed gets ``error``."""
    import xml.etree.ElementTree as ET

    for b in batches:
        out = []
        for set_name, file_name, content in zip(b["set_name"], b["file_name"], b["content"]):
            stem = file_name[:-4] if file_name.lower().endswith(".xml") else file_name
            try:
                root = ET.fromstring(content)
                kids = list(root)
                note = "".join(kids[0].itertext()) if kids else None
                tags = [{"tag": el.tag, "time": el.get("time")} for el in (list(kids[1]) if len(kids) > 1 else [])]
                out.append((set_name, stem, file_name, note, tags, None))
            except ET.ParseError as e:
                out.append((set_name, stem, file_name, None, None, str(e)))
        yield pd.DataFrame(out, columns=[f.name for f in RECORD_SCHEMA.fields])


# The batch parser runs in Python workers; shipping this module's functions by
# value means executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_records(record_files: DataFrame) -> DataFrame:
    """``(set_name, id, file_name, note, tags, error)`` per record file, ``error`` set when not well-formed.

    One file is one row and is parsed by the standard XML parser inside
    Arrow batches; Spark spreads the files over tasks.
    """
    return record_files.select("set_name", "file_name", "content").mapInPandas(_parse_batches, RECORD_SCHEMA)


def read_xml_records(record_files: DataFrame) -> DataFrame:
    """Well-formed records: the note exactly (leading newlines kept) and ``(tag, time)`` in document order."""
    return parse_records(record_files).where(F.col("error").isNull()).select("set_name", "id", "note", "tags")


def risk_factor_labels(records: DataFrame) -> DataFrame:
    from wardflow.operators.labels import risk_factor_labels as labels
    return labels(records)


# --- heading spans ---------------------------------------------------------------

def parse_heading_lines(lines: DataFrame) -> DataFrame:
    """Fields of each heading line, with ``ok`` false when it is malformed.

    Fields are split on Unicode white space; fields 2 and 3 are the span,
    fields 4 on the lower-cased heading.
    """
    fields = F.split(tx.strip("line"), r"(?U)\s+")
    start = F.try_element_at(fields, F.lit(3)).try_cast("int")
    end = F.try_element_at(fields, F.lit(4)).try_cast("int")
    heading = F.lower(F.array_join(F.slice(fields, 5, F.greatest(F.size(fields) - 4, F.lit(1))), " "))
    ok = (F.size(fields) >= 5) & start.isNotNull() & end.isNotNull()
    return lines.select("set_name", "file_name", "line_no", start.alias("span_start"), end.alias("span_end"),
                        heading.alias("heading"), ok.alias("ok"))


def read_heading_spans(lines: DataFrame) -> DataFrame:
    """Well-formed heading lines as ``(set_name, file_name, span_start, span_end, heading)``."""
    return (parse_heading_lines(lines).where("ok")
            .select("set_name", "file_name", "span_start", "span_end", "heading"))


def normalize_headings(spans: DataFrame, aliases: dict[str, str] = HEADING_ALIASES) -> DataFrame:
    """``new_heading``: noise characters blanked, edge spaces stripped, then an alias mapped."""
    cleaned = F.btrim(F.regexp_replace("heading", _HEADING_NOISE, " "), F.lit(" "))
    mapping = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k), F.lit(v))]) if aliases else None
    new = F.coalesce(F.try_element_at(mapping, cleaned), cleaned) if mapping is not None else cleaned
    return spans.select("set_name", "file_name", "span_start", "span_end", "heading", new.alias("new_heading"))


def section_spans(spans: DataFrame) -> DataFrame:
    """Body bounds per heading: after its end, to before the next heading's start, or ``-1`` (note end)."""
    w = Window.partitionBy("set_name", "file_name").orderBy("span_start")
    nxt = F.lead("span_start").over(w)
    return spans.select("*", (F.col("span_end") + 1).alias("sec_start"),
                        F.coalesce(nxt - 1, F.lit(-1)).alias("sec_end"))


def clean_body(body: Column) -> Column:
    """Strip, blank rulers, collapse white space, strip."""
    out = F.regexp_replace(tx.strip(body), _RULER, " ")
    return tx.strip(F.regexp_replace(out, r"(?U)\s+", " "))


def file_stem(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"\.[^.]*$", "")


def slice_sections(sections: DataFrame, records: DataFrame) -> DataFrame:
    """Section bodies cut from the notes (code points ``[sec_start, sec_end)``, ``-1`` = to the end).

    Rows with an empty body or without a parsed record are dropped.
    """
    notes = records.select("set_name", F.col("id").alias("stem"), "note")
    joined = sections.withColumn("stem", file_stem("file_name")).join(notes, ["set_name", "stem"])
    length = F.when(F.col("sec_end") < 0, F.length("note") - F.col("sec_start")) \
        .otherwise(F.col("sec_end") - F.col("sec_start"))
    body = clean_body(tx.codepoint_slice(F.col("note"), F.col("sec_start"), length))
    return (joined.select(*[c for c in sections.columns], body.alias("body"))
            .where(F.col("body") != ""))


def heading_sections(lines: DataFrame, records: DataFrame, aliases: dict[str, str] = HEADING_ALIASES) -> DataFrame:
    """Every non-empty section of every record: normalized heading, bounds and body."""
    spans = read_heading_spans(lines)
    bounded = section_spans(spans).join(normalize_headings(spans, aliases),
                                        ["set_name", "file_name", "span_start", "span_end", "heading"])
    return slice_sections(bounded, records)


def _render(entries: Column) -> Column:
    """``HEADING: body`` blocks in ``span_start`` order, joined by a blank line."""
    return F.array_join(F.transform(F.array_sort(entries), lambda e: e["block"]), "\n\n")


def span_texts(sections: DataFrame, admission: Sequence[str] = SPAN_ADMISSION,
               discharge: Sequence[str] = SPAN_DISCHARGE) -> DataFrame:
    """Per record file: the rendered admission and discharge texts of its routed sections."""
    block = F.struct("span_start", F.concat(F.upper("new_heading"), F.lit(": "), F.col("body")).alias("block"))
    adm, dis = F.col("new_heading").isin(*admission), F.col("new_heading").isin(*discharge)
    return (sections.where(adm | dis)
            .groupBy("set_name", "file_name")
            .agg(_render(F.collect_list(F.when(adm, block))).alias("admission"),
                 _render(F.collect_list(F.when(dis, block))).alias("discharge")))


def _mandatory(text: Column, mandatory: Sequence[str]) -> Column:
    cond = F.lit(False)
    for m in mandatory:
        cond = cond | text.contains(m)
    return cond


def span_admission_notes(sections: DataFrame, admission: Sequence[str] = SPAN_ADMISSION,
                         mandatory: Sequence[str] = SPAN_ADMISSION_MANDATORY) -> DataFrame:
    """Admission-only text per record: ``id`` the file stem, ``subject_id`` its first three characters."""
    texts = span_texts(sections, admission, ())
    return (texts.where((F.col("admission") != "") & _mandatory(F.col("admission"), mandatory))
            .select("set_name", file_stem("file_name").alias("id"), F.substring("file_name", 1, 3).alias("subject_id"),
                    F.col("admission").alias("text")))


def span_pairs(sections: DataFrame, admission: Sequence[str] = SPAN_ADMISSION,
               discharge: Sequence[str] = SPAN_DISCHARGE,
               mandatory: Sequence[str] = SPAN_ADMISSION_MANDATORY) -> DataFrame:
    """Admission and discharge texts per record; both non-empty and the admission side mandatory-checked."""
    texts = span_texts(sections, admission, discharge)
    keep = (F.col("admission") != "") & (F.col("discharge") != "") & _mandatory(F.col("admission"), mandatory)
    return texts.where(keep).select("set_name", file_stem("file_name").alias("id"),
                                    patient_of("file_name").alias("patient"), "admission", "discharge")


def patient_of(file_name: Column | str) -> Column:
    """A record's patient: its file name up to the first ``-``."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(col, "-", 1)


# --- labelled sentences ------------------------------------------------------------

def sentences_to_sections(sentences: DataFrame, sections: Sequence[str]) -> DataFrame:
    """Per file and known section (with its 1-based rank): sentences concatenated in ``pos`` order.

    Rows equal in all columns count once; null sentences are skipped; null
    positions sort last, then by sentence.
    """
    ranks = F.create_map(*[x for i, s in enumerate(sections) for x in (F.lit(s), F.lit(i + 1))])
    rows = (sentences.dropDuplicates()
            .where(F.col("sentence").isNotNull())
            .withColumn("rank", F.try_element_at(ranks, F.col("section")))
            .where(F.col("rank").isNotNull()))
    entry = F.struct(F.col("pos").isNull().alias("unplaced"), F.col("pos"), F.col("sentence").alias("text"))
    return (rows.groupBy("set_name", "file_name", "section", "rank")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["text"]), "")
                 .alias("body"))
            .select("set_name", "file_name", "section", F.col("rank").cast("int").alias("rank"), "body"))


def sentence_pairs(sentences: DataFrame, admission: Sequence[str] = SENTENCE_ADMISSION,
                   discharge: Sequence[str] = SENTENCE_DISCHARGE) -> DataFrame:
    """Per file both sides: ``SECTION: body`` blocks in list order, lower-cased bodies, joined by a space."""
    known = list(dict.fromkeys([*admission, *discharge]))
    bodies = sentences_to_sections(sentences, known)
    a_rank = F.create_map(*[x for i, s in enumerate(admission) for x in (F.lit(s), F.lit(i))])
    d_rank = F.create_map(*[x for i, s in enumerate(discharge) for x in (F.lit(s), F.lit(i))])
    block = F.concat(F.upper("section"), F.lit(": "), F.lower("body"))

    def side(rank_map):
        r = F.try_element_at(rank_map, F.col("section"))
        return F.collect_list(F.when(r.isNotNull(), F.struct(r.alias("r"), block.alias("text"))))

    per_file = bodies.groupBy("set_name", "file_name").agg(side(a_rank).alias("a"), side(d_rank).alias("d"))
    out = per_file.select(
        "set_name", file_stem("file_name").alias("id"),
        tx.strip(F.array_join(F.transform(F.array_sort("a"), lambda e: e["text"]), " ")).alias("admission"),
        tx.strip(F.array_join(F.transform(F.array_sort("d"), lambda e: e["text"]), " ")).alias("discharge"))
    return out.where((F.col("admission") != "") & (F.col("discharge") != ""))


def risk_factor_task(sentences: DataFrame, records: DataFrame,
                     sections: Sequence[str] = RISK_FACTOR_SECTIONS) -> DataFrame:
    """Admission sentences of each record, space-joined in order, with its risk-factor code groups."""
    from wardflow.operators.labels import risk_factor_labels as labels
    rows = (sentences.dropDuplicates()
            .where(F.col("sentence").isNotNull() & F.col("section").isin(*sections)))
    entry = F.struct(F.col("pos").isNull().alias("unplaced"), F.col("pos"), F.col("sentence").alias("text"))
    texts = (rows.groupBy("set_name", "file_name")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["text"]), " ")
                  .alias("text"))
             .select("set_name", F.expr("substring(file_name, 1, char_length(file_name) - 4)").alias("patient_id"),
                     "text"))
    lab = labels(records).select("set_name", F.col("id").alias("patient_id"),
                                 F.array_join("labels", ",").alias("labels"))
    return texts.join(lab, ["set_name", "patient_id"])
