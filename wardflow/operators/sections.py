"""Sections of discharge summaries known at admission or at discharge.

Each section is one Java regular expression over the note.  All bodies of a
row are computed in one projection and handed on through ``inline`` of a
one-element array: that keeps Catalyst from copying the expensive
extractions into the filter that follows, so every pattern runs once per note.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import text as tx

# Sections known at admission: (searched heading, rendered title), in output order.
ADMISSION_SECTIONS: tuple[tuple[str, str], ...] = (
    ("chief complaint:", "CHIEF COMPLAINT"),
    ("present illness:", "PRESENT ILLNESS"),
    ("medical history:", "MEDICAL HISTORY"),
    ("medications on admission:", "MEDICATION ON ADMISSION"),
    ("allergies:", "ALLERGIES"),
    ("physical exam:", "PHYSICAL EXAM"),
    ("family history:", "FAMILY HISTORY"),
    ("social history:", "SOCIAL HISTORY"),
)
# Any of these must be non-empty for an admission note to be kept.
ADMISSION_MANDATORY = ("CHIEF COMPLAINT", "PRESENT ILLNESS", "MEDICAL HISTORY")

# Admission sections of the note pairs: spellings tried in order until one matches.
PAIR_ADMISSION_SECTIONS: tuple[tuple[tuple[str, ...], str], ...] = (
    (("chief complaint:",), "CHIEF COMPLAINT"),
    (("present illness:",), "PRESENT ILLNESS"),
    (("medical history:",), "MEDICAL HISTORY"),
    (("medications on admission:",), "MEDICATION ON ADMISSION"),
    (("allergy:", "allergies:"), "ALLERGIES"),
    (("physical exam:", "physical examination:"), "PHYSICAL EXAM"),
    (("family history:",), "FAMILY HISTORY"),
    (("social history:",), "SOCIAL HISTORY"),
)
# Sections written at discharge, with their spellings, in output order.
PAIR_DISCHARGE_SECTIONS: tuple[tuple[tuple[str, ...], str], ...] = (
    (("procedure:",), "MAJOR SURGICAL / INVASIVE PROCEDURE"),
    (("pertinent results:",), "PERTINENT RESULTS"),
    (("hospital course:",), "HOSPITAL COURSE"),
    (("discharge medications:", "discharge medication:"), "DISCHARGE MEDICATIONS"),
    (("discharge diagnosis:", "discharge diagnoses:"), "DISCHARGE DIAGNOSES"),
    (("discharge condition:",), "DISCHARGE CONDITION"),
)
PAIR_DISCHARGE_MANDATORY = ("HOSPITAL COURSE", "DISCHARGE DIAGNOSES")


def _field(title: str) -> str:
    return "s_" + "".join(ch if ch.isalnum() else "_" for ch in title.lower())


def with_sections(df: DataFrame, sections: Sequence[tuple[Sequence[str], str]], text_col: str = "text",
                  keep: Sequence[str] | None = None) -> DataFrame:
    """Add one flattened body column per section, each pattern evaluated once.

    ``sections`` holds (spellings, title) pairs; the column of a title is
    ``s_<title in snake case>``.
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c != text_col]
    bodies = [tx.extract_with_fallback(F.col(text_col), list(spellings)).alias(_field(title))
              for spellings, title in sections]
    carried = [F.col(c).alias(c) for c in keep]
    return df.select(F.inline(F.array(F.struct(*carried, *bodies))))


def extract_sections(cohort: DataFrame, heading: str = "chief complaint:") -> DataFrame:
    """One row per cohort stay with the body of ``heading`` (``''`` when absent)."""
    return cohort.select("hadm_id", tx.extract_section(F.col("text"), heading).alias("body"))


def extract_with_fallback(cohort: DataFrame, headings: Sequence[str] = ("allergy:", "allergies:")) -> DataFrame:
    """One row per stay with the body of the first spelling in ``headings`` that matches."""
    return cohort.select("hadm_id", tx.extract_with_fallback(F.col("text"), list(headings)).alias("body"))


def _nonempty_any(titles: Sequence[str]):
    cond = None
    for t in titles:
        c = F.col(_field(t)) != ""
        cond = c if cond is None else (cond | c)
    return cond


def admission_note(cohort: DataFrame, sections=ADMISSION_SECTIONS, mandatory=ADMISSION_MANDATORY) -> DataFrame:
    """Reduce each stay's summary to the sections known at admission.

    Stays where every mandatory body is empty are dropped; the text renders
    ``TITLE: body`` for all sections, empty ones included, between blank lines.
    """
    spec = [((heading,), title) for heading, title in sections]
    wide = with_sections(cohort, spec, keep=["hadm_id", "row_id", "subject_id"])
    return (wide
            .where(_nonempty_any(mandatory))
            .select("hadm_id", "row_id", "subject_id",
                    tx.render_blocks([(title, F.col(_field(title))) for _, title in sections]).alias("text")))


def admission_discharge_texts(cohort: DataFrame,
                              admission=PAIR_ADMISSION_SECTIONS, discharge=PAIR_DISCHARGE_SECTIONS,
                              admission_mandatory=ADMISSION_MANDATORY,
                              discharge_mandatory=PAIR_DISCHARGE_MANDATORY) -> DataFrame:
    """Per stay, the rendered admission and discharge sides, both mandatory checks applied."""
    wide = with_sections(cohort, list(admission) + list(discharge), keep=["hadm_id", "subject_id"])
    return (wide
            .where(_nonempty_any(admission_mandatory) & _nonempty_any(discharge_mandatory))
            .select("hadm_id", "subject_id",
                    tx.render_blocks([(t, F.col(_field(t))) for _, t in admission]).alias("text_admission"),
                    tx.render_blocks([(t, F.col(_field(t))) for _, t in discharge]).alias("text_discharge")))


def _sql_section(heading: str) -> str:
    pat = "(?is)\\Q" + heading.replace("'", "''") + "\\E(.+?)\\n\\n[^()\\\\|\\d.\\n]+?:"
    return f"regexp_extract(text, '{pat}', 1)"


def sql_section_body(heading: str) -> str:
    """DuckDB expression of a flattened, stripped body (for oracle statements)."""
    return f"trim(replace({_sql_section(heading)}, chr(10), ' '), '{tx.UNICODE_WHITESPACE}')"


def sql_fallback_body(headings: Sequence[str]) -> str:
    raw = "coalesce(" + ", ".join(f"nullif({_sql_section(h)}, '')" for h in headings) + ", '')"
    return f"trim(replace({raw}, chr(10), ' '), '{tx.UNICODE_WHITESPACE}')"


def admission_note_sql(cohort_sql: str) -> str:
    cols = ",\n  ".join(f"{sql_section_body(h)} AS {_field(t)}" for h, t in ADMISSION_SECTIONS)
    render = " || chr(10) || chr(10) || ".join(f"'{t}: ' || {_field(t)}" for _, t in ADMISSION_SECTIONS)
    cond = " OR ".join(f"{_field(t)} <> ''" for t in ADMISSION_MANDATORY)
    return f"""
WITH cohort AS ({cohort_sql}),
wide AS (SELECT hadm_id, row_id, subject_id,
  {cols}
FROM cohort)
SELECT hadm_id, row_id, subject_id, {render} AS text FROM wide WHERE {cond}
"""
