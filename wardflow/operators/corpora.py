"""Admission/discharge text pairs from sectioned and span-annotated corpora.

Every corpus becomes ``(doc_id, admission, discharge)``: sections or spans
are routed to a side by heading, label or aspect and concatenated in a fixed
order.  A document is one row holding its sections or annotations, so
routing a sectioned document is pure array work inside its row (no
shuffle).  Span corpora first cut each span's text inside the document row
(the note is never copied per span), then explode only the spans and
regroup them by document once: the exchange is on ``doc_id`` and every later
grouping refines that key, so Spark plans no second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import text as tx

# Transcription section headings that describe the patient at admission.
TRANSCRIPTION_ADMISSION = (
    "CHIEF COMPLAINT", "HISTORY OF PRESENT ILLNESS", "PAST MEDICAL HISTORY", "PAST SURGICAL HISTORY", "ALLERGIES",
    "MEDICATIONS", "SOCIAL HISTORY", "FAMILY HISTORY", "REVIEW OF SYSTEMS", "PHYSICAL EXAMINATION",
)
# Transcription section headings written at or after discharge.
TRANSCRIPTION_DISCHARGE = (
    "HOSPITAL COURSE", "PROCEDURE PERFORMED", "FINDINGS", "DISCHARGE DIAGNOSES", "DISCHARGE MEDICATIONS",
    "DISPOSITION", "CONDITION ON DISCHARGE", "FOLLOWUP",
)

# Cleaned article headings of the admission side.
ARTICLE_ADMISSION = (
    "case presentation", "background", "clinical features", "presentation of case", "patient history",
    "diagnosis", "symptoms and signs", "clinical characteristics",
)
# Cleaned article headings of the discharge side.
ARTICLE_DISCHARGE = (
    "treatment", "outcome and followup", "management", "discussion", "complications", "therapy", "results",
    "conclusions", "imaging findings", "laboratory investigations", "clinical characteristics",
)
# Heading words that send an article span to the admission side (``diagnosis`` only without ``differential``).
ARTICLE_ADMISSION_WORDS = ("features",)
# Heading words that send an article span to the discharge side.
ARTICLE_DISCHARGE_WORDS = ("treatment", "findings", "complications", "procedure", "management", "followup",
                           "therapy", "differential")

# Encyclopedia section labels of the admission side, and of the discharge side.
ENCYCLOPEDIA_ADMISSION = ("disease.symptom", "disease.cause")
ENCYCLOPEDIA_DISCHARGE = tuple("disease." + t for t in (
    "treatment", "diagnosis", "prognosis", "epidemiology", "prevention", "complication", "genetics",
    "classification", "pathophysiology", "management", "medication", "screening", "risk_factor", "history",
    "other"))

# Question-answer aspects of the admission side, and of the discharge side.
QA_ADMISSION = ("overview", "symptoms", "causes")
QA_DISCHARGE = ("treatment", "outlook", "complications", "prevention", "exams and tests", "research", "support",
                "considerations")

# Boilerplate passages deleted from question-answer texts, in this order.
QA_BOILERPLATE = (
    "These resources address the diagnosis or management of",
    "Additional information is available",
    "This information is not a substitute for medical advice.",
    "See the list below.",
)


def _lit_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def _both_sides(df: DataFrame) -> DataFrame:
    return df.where((F.col("admission") != "") & (F.col("discharge") != ""))


# --- sectioned documents -------------------------------------------------------

def _side_of_sections(sections: Column, headings: Sequence[str]) -> Column:
    """``heading: content `` of matching sections in array order, newlines deleted, stripped."""
    names = _lit_array(headings)
    picked = F.filter(sections, lambda s: F.coalesce(F.array_contains(names, s["heading"]), F.lit(False)))
    parts = F.transform(picked, lambda s: F.concat(s["heading"], F.lit(": "), F.coalesce(s["content"], F.lit("")),
                                                   F.lit(" ")))
    return tx.strip(F.replace(F.array_join(parts, ""), F.lit("\n"), F.lit("")))


def route_sections(docs: DataFrame, admission: Sequence[str] = TRANSCRIPTION_ADMISSION,
                   discharge: Sequence[str] = TRANSCRIPTION_DISCHARGE, keep: Sequence[str] = ()) -> DataFrame:
    """Per document both sides of its exactly-matching sections; documents lacking a side drop out."""
    routed = docs.select("doc_id", *keep, _side_of_sections(F.col("sections"), admission).alias("admission"),
                         _side_of_sections(F.col("sections"), discharge).alias("discharge"))
    return _both_sides(routed)


# --- span-annotated documents ----------------------------------------------------

def indexed_spans(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per annotation: ``doc_id``, its 0-based ``pos``, ``fields`` and the span ``text``.

    The span is cut inside the document row (code points ``[begin,
    begin + length)``, clipped), so the document text is never duplicated.
    """
    spans = F.transform("annotations", lambda a, i: F.struct(
        i.alias("pos"), *[a[f].alias(f) for f in fields],
        tx.codepoint_slice(F.col("text"), a["begin"], a["length"]).alias("text")))
    return docs.select("doc_id", F.inline(spans))


def clean_heading(c: Column | str) -> Column:
    """Lower-case, keep only ``a``-``z`` and spaces, strip edge spaces."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(F.regexp_replace(F.lower(col), "[^a-z ]", ""), F.lit(" "))


def heading_side(cleaned: Column, admission: Sequence[str] = ARTICLE_ADMISSION,
                 discharge: Sequence[str] = ARTICLE_DISCHARGE) -> Column:
    """``admission``, ``discharge`` or null for a cleaned heading; the admission rule wins."""
    adm = cleaned.isin(*admission)
    for w in ARTICLE_ADMISSION_WORDS:
        adm = adm | cleaned.contains(w)
    adm = adm | (cleaned.contains("diagnosis") & ~cleaned.contains("differential"))
    dis = cleaned.isin(*discharge)
    for w in ARTICLE_DISCHARGE_WORDS:
        dis = dis | cleaned.contains(w)
    return F.when(adm, "admission").when(dis, "discharge")


def route_by_keywords(docs: DataFrame, corpus: str = "article") -> DataFrame:
    """Side of every distinct non-null article heading."""
    headings = (docs.where(F.col("corpus") == corpus)
                .select(F.explode("annotations.section_heading").alias("section_heading"))
                .where(F.col("section_heading").isNotNull()).distinct())
    cleaned = clean_heading("section_heading")
    return headings.select("section_heading", cleaned.alias("cleaned"), heading_side(cleaned).alias("side"))


def has_admission_section(docs: DataFrame, admission: Sequence[str] = ARTICLE_ADMISSION,
                          corpus: str = "article") -> DataFrame:
    """Articles with some annotation whose cleaned heading is exactly in ``admission``, with their count."""
    return (docs.where(F.col("corpus") == corpus)
            .select("doc_id", _admission_spans(admission).cast("bigint").alias("n_admission_spans"))
            .where(F.col("n_admission_spans") > 0))


def _admission_spans(admission: Sequence[str]) -> Column:
    """How many annotations of a row have a cleaned heading exactly in ``admission``."""
    names = _lit_array(admission)
    return F.size(F.filter("annotations", lambda a: F.coalesce(
        F.array_contains(names, clean_heading(a["section_heading"])), F.lit(False))))


def _ordered_join(entries: Column, sep: str) -> Column:
    """Join the ``text`` of ``struct(order..., text)`` entries in order."""
    return F.array_join(F.transform(F.array_sort(entries), lambda e: e["text"]), sep)


def article_pairs(docs: DataFrame, admission: Sequence[str] = ARTICLE_ADMISSION,
                  discharge: Sequence[str] = ARTICLE_DISCHARGE, holdout=None, corpus: str = "article") -> DataFrame:
    """Admission and discharge sides of case-report articles.

    Articles without an exact admission heading are skipped; ``holdout``
    (a function adding ``split``) is applied to the kept articles before the
    both-sides filter.  Spans join in annotation order with single spaces,
    ``[`` deleted.
    """
    spans = F.transform("annotations", lambda a: F.struct(
        heading_side(clean_heading(a["section_heading"]), admission, discharge).alias("side"),
        F.replace(tx.codepoint_slice(F.col("text"), a["begin"], a["length"]), F.lit("["), F.lit("")).alias("text")))

    def side(name: str) -> Column:
        texts = F.transform(F.filter("spans", lambda s: s["side"] == name), lambda s: s["text"])
        return tx.strip(F.array_join(texts, " ")).alias(name)

    sides = (docs.where((F.col("corpus") == corpus) & (_admission_spans(admission) > 0))
             .select("doc_id", spans.alias("spans"))
             .select("doc_id", side("admission"), side("discharge")))
    if holdout is not None:
        sides = holdout(sides)
    return _both_sides(sides)


def keyed_excerpts(spans: DataFrame, label_col: str, key_col: str) -> DataFrame:
    """Per document and label: the excerpt of its spans, one entry per distinct ``key_col``.

    An entry's text is the last span with that key and its place the first
    one's; entries join in place order with no separator.  Spans are
    regrouped by document once (one exchange on ``doc_id``).
    """
    entries = (spans.repartition("doc_id")
               .groupBy("doc_id", label_col, key_col)
               .agg(F.min("pos").alias("first_pos"), F.max_by("text", "pos").alias("text")))
    return (entries.groupBy("doc_id", label_col)
            .agg(_ordered_join(F.collect_list(F.struct("first_pos", "text")), "").alias("excerpt")))


def label_excerpts(docs: DataFrame, corpus: str = "encyclopedia") -> DataFrame:
    """Per encyclopedia document and non-null section label: its excerpt (last span per heading wins)."""
    spans = (indexed_spans(docs.where(F.col("corpus") == corpus), ["section_label", "section_heading"])
             .where(F.col("section_label").isNotNull()))
    return keyed_excerpts(spans, "section_label", "section_heading")


def _sides_from_excerpts(excerpts: DataFrame, label_col: str, admission: Sequence[str],
                         discharge: Sequence[str]) -> DataFrame:
    """Per document, each side joins its non-empty excerpts, labels in code-point order, with a space."""
    e = excerpts.where(F.col("excerpt") != "")

    def side(names):
        return F.collect_list(F.when(F.col(label_col).isin(*names), F.struct(F.col(label_col).alias("k"),
                                                                              F.col("excerpt").alias("text"))))
    return (e.groupBy("doc_id")
            .agg(_ordered_join(side(admission), " ").alias("admission"),
                 _ordered_join(side(discharge), " ").alias("discharge")))


def encyclopedia_pairs(docs: DataFrame, admission: Sequence[str] = ENCYCLOPEDIA_ADMISSION,
                       discharge: Sequence[str] = ENCYCLOPEDIA_DISCHARGE, corpus: str = "encyclopedia") -> DataFrame:
    """Symptom and cause excerpts against the other labels, white space normalized."""
    excerpts = label_excerpts(docs, corpus).where(F.col("section_label").isin(*admission, *discharge))
    sides = _sides_from_excerpts(excerpts, "section_label", admission, discharge)
    return _both_sides(sides.select("doc_id", tx.normalize_whitespace("admission").alias("admission"),
                                    tx.normalize_whitespace("discharge").alias("discharge")))


def qa_excerpts(docs: DataFrame, corpus: str = "qa") -> DataFrame:
    """Per question-answer document and aspect: its excerpt (last span per focus wins)."""
    spans = (indexed_spans(docs.where(F.col("corpus") == corpus), ["aspect", "focus"])
             .where(F.col("aspect").isNotNull()))
    return keyed_excerpts(spans, "aspect", "focus")


def qa_pairs(docs: DataFrame, admission: Sequence[str] = QA_ADMISSION, discharge: Sequence[str] = QA_DISCHARGE,
             corpus: str = "qa") -> DataFrame:
    """Overview, symptoms and causes against the other aspects; leading questions cut per side."""
    excerpts = qa_excerpts(docs, corpus).where(F.col("aspect").isin(*admission, *discharge))
    sides = _both_sides(_sides_from_excerpts(excerpts, "aspect", admission, discharge))
    return sides.select("doc_id",
                        tx.normalize_whitespace(tx.strip_leading_question("admission")).alias("admission"),
                        tx.normalize_whitespace(tx.strip_leading_question("discharge")).alias("discharge"))


def remove_boilerplate(pairs: DataFrame, phrases: Sequence[str] = QA_BOILERPLATE) -> DataFrame:
    """Delete each boilerplate phrase from both sides, in list order; rows are kept."""
    return pairs.select("doc_id", tx.delete_all("admission", phrases).alias("admission"),
                        tx.delete_all("discharge", phrases).alias("discharge"))


def strip_leading_question(docs: DataFrame, corpus: str = "qa") -> DataFrame:
    """Every question-answer span with an aspect, its leading question cut, stripped."""
    spans = (indexed_spans(docs.where(F.col("corpus") == corpus), ["aspect"])
             .where(F.col("aspect").isNotNull()))
    return spans.select("doc_id", F.col("pos").cast("int").alias("ordinal"),
                        tx.strip(tx.strip_leading_question("text")).alias("text"))


def normalize_whitespace(docs: DataFrame) -> DataFrame:
    """Every document's text with CR deleted and white-space runs collapsed to one space, stripped."""
    return docs.select("doc_id", tx.normalize_whitespace("text").alias("text"))
