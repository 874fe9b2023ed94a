"""Runnable jobs: each takes ``(spark, data_dir)`` and returns its result DataFrame.

``data_dir`` holds one Parquet table per name (``notes.parquet``, ...).  Jobs
whose result is a written dataset write it under a fresh folder of the shared
work root (``spark.checkpoint.dir``) and return the rows read back from it,
so the result is exactly what a consumer of the files sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators import cohort as ch
from wardflow.operators import labels as lb
from wardflow.operators import metrics as mt
from wardflow.operators import sections as sc
from wardflow.operators import splits as sp
from wardflow.plans import tasks as tk
from wardflow.session import new_output_dir, work_root
from wardflow.sources import task_files as tf
from wardflow.sources.tables import Tables

MORTALITY_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                                 T.StructField("hospital_expire_flag", T.IntegerType())])
LOS_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("los_label", T.IntegerType())])
READMISSION_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                                   T.StructField("readmitted", T.IntegerType())])
CODES_SCHEMA =T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                             T.StructField("short_codes", T.StringType())])
LABELS_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                              T.StructField("labels", T.StringType())])
PAIRS_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text_admission", T.StringType()),
                             T.StructField("text_discharge", T.StringType())])


# --- cohort -----------------------------------------------------------------

def exclude_newborns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ch.exclude_newborns(t.notes, t.admissions)


def discharge_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.discharge_summaries(Tables(spark, data_dir).notes)


def dedupe_latest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.dedupe_latest_text(ch.discharge_summaries(Tables(spark, data_dir).notes))


def merge_addenda(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.merge_addenda(dedupe_latest_text(spark, data_dir))


def latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.latest_report(dedupe_latest_text(spark, data_dir))


def cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ch.build_cohort(t.notes, t.admissions)


def build_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort table (Parquet, keyed by ``hadm_id``) and return it."""
    out = new_output_dir(spark, "cohort")
    cohort_table(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def extract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.extract_sections(cohort_table(spark, data_dir))


def extract_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.extract_with_fallback(cohort_table(spark, data_dir))


def scrub_outcome_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.functions.text import scrub_outcome_phrases as scrub
    return cohort_table(spark, data_dir).select("hadm_id", scrub("text").alias("text"))


def mortality_label(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lb.mortality_label(cohort_table(spark, data_dir), t.admissions)


def length_of_stay_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.length_of_stay_label(Tables(spark, data_dir).admissions)


def admission_note(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.admission_note(cohort_table(spark, data_dir))


# --- outcome tasks ------------------------------------------------------------

def _write_and_read(spark: SparkSession, rows: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    out = new_output_dir(spark, name)
    tf.write_task_splits(rows, out, [f.name for f in schema.fields])
    return tf.read_task_splits(spark, out, schema)


def mortality_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tk.mortality_task(t.notes, t.admissions, t.patient_splits)


def mortality_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality dataset written as one quoted CSV folder per split, shuffled with seed 123."""
    return _write_and_read(spark, mortality_rows(spark, data_dir), "mortality_task", MORTALITY_SCHEMA)


def split_by_patient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sp.split_by_patient_lists(cohort_table(spark, data_dir), t.patient_splits) \
        .select("hadm_id", "subject_id", "split")


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.seeded_shuffle(mortality_rows(spark, data_dir).select("id", "split")).select("id", "split", "ordinal")


def write_task_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality dataset under a fixed path, where each run replaces the one before in one step."""
    root = f"{work_root(spark)}/mortality_splits"
    tf.replace_task_splits(mortality_rows(spark, data_dir), root, [f.name for f in MORTALITY_SCHEMA.fields])
    return tf.read_current_task_splits(spark, root, MORTALITY_SCHEMA)


def length_of_stay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tk.length_of_stay_task(t.notes, t.admissions, t.patient_splits)


def length_of_stay_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-of-stay dataset written as one quoted CSV folder per split, shuffled with seed 123."""
    return _write_and_read(spark, length_of_stay_rows(spark, data_dir), "length_of_stay_task", LOS_SCHEMA)


def readmission_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day readmission dataset written as one quoted CSV folder per split, shuffled with seed 123."""
    t = Tables(spark, data_dir)
    rows = tk.readmission_task(t.notes, t.admissions, t.patient_splits)
    return _write_and_read(spark, rows, "readmission_task", READMISSION_SCHEMA)


def _facts(t: Tables, kind: str) -> DataFrame:
    return t.diagnoses if kind == "diagnosis" else t.procedures


def code_group_rows(spark: SparkSession, data_dir: str, kind: str = "diagnosis") -> DataFrame:
    t = Tables(spark, data_dir)
    return tk.code_group_task(t.notes, t.admissions, _facts(t, kind), t.patient_splits, kind)


def _code_group_task(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Grouped-code dataset and its first-seen code vocabulary, both written; returns the dataset."""
    t = Tables(spark, data_dir)
    out = new_output_dir(spark, f"{kind}_task")
    tf.write_task_splits(code_group_rows(spark, data_dir, kind), out + "/splits", ["id", "text", "short_codes"])
    vocab = lb.label_vocabulary(_facts(t, kind), kind)
    tf.write_vocabulary(tf.vocabulary_line(vocab, "short_code", "position"), out + "/vocabulary")
    return tf.read_task_splits(spark, out + "/splits", CODES_SCHEMA)


def diagnosis_task(spark: SparkSession, data_dir: str) -> DataFrame:
    return _code_group_task(spark, data_dir, "diagnosis")


def procedure_task(spark: SparkSession, data_dir: str) -> DataFrame:
    return _code_group_task(spark, data_dir, "procedure")


def code_hierarchy_rows(spark: SparkSession, data_dir: str, kind: str = "diagnosis") -> DataFrame:
    t = Tables(spark, data_dir)
    return tk.code_hierarchy_task(t.notes, t.admissions, _facts(t, kind), t.code_titles, t.patient_splits, kind)


def _code_hierarchy_task(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Hierarchy dataset and the sorted vocabulary of its kept stays, both written."""
    out = new_output_dir(spark, f"{kind}_plus_task")
    tf.write_task_splits(code_hierarchy_rows(spark, data_dir, kind), out + "/splits", ["id", "text", "labels"])
    written = tf.read_task_splits(spark, out + "/splits", LABELS_SCHEMA)
    vocab = tk.hierarchy_vocabulary(written)
    tf.write_vocabulary(tf.vocabulary_line(vocab, "label", "position"), out + "/vocabulary")
    return written


def diagnosis_plus_task(spark: SparkSession, data_dir: str) -> DataFrame:
    return _code_hierarchy_task(spark, data_dir, "diagnosis")


def procedure_plus_task(spark: SparkSession, data_dir: str) -> DataFrame:
    return _code_hierarchy_task(spark, data_dir, "procedure")


def note_pair_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tk.note_pairs(t.notes, t.admissions, t.patient_splits)


def note_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission/discharge pairs per stay, written per split, plus the pair text of train patients."""
    from wardflow.sources import pair_text as pt
    out = new_output_dir(spark, "note_pairs")
    tf.write_task_splits(note_pair_rows(spark, data_dir), out + "/splits",
                         ["id", "text_admission", "text_discharge"])
    written = tf.read_task_splits(spark, out + "/splits", PAIRS_SCHEMA)
    pt.write_pair_text(written.where(F.col("split") == "train"), out + "/pretraining",
                       "text_admission", "text_discharge", order_col="id")
    return written


def write_pair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-split note pairs as pair text records (also written as one text file)."""
    from wardflow.sources import pair_text as pt
    train = note_pair_rows(spark, data_dir).where(F.col("split") == "train")
    out = new_output_dir(spark, "pair_text")
    pt.write_pair_text(train, out, "text_admission", "text_discharge", order_col="id")
    return train.select("id", pt.pair_record("text_admission", "text_discharge").alias("record"))


# --- labels -------------------------------------------------------------------

def truncate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lb.truncate_codes(t.diagnoses, "diagnosis").unionByName(lb.truncate_codes(t.procedures, "procedure"))


def code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.code_sets(Tables(spark, data_dir).diagnoses, "diagnosis")


def title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.title_words(Tables(spark, data_dir).code_titles)


def hierarchy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lb.hierarchy_labels(t.diagnoses, t.code_titles, "diagnosis")


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.label_vocabulary(Tables(spark, data_dir).diagnoses, "diagnosis")


def write_label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diagnosis-group vocabulary as one space-separated line, written as a one-line text file."""
    line = tf.vocabulary_line(label_vocabulary(spark, data_dir), "short_code", "position")
    out = new_output_dir(spark, "vocabulary")
    tf.write_vocabulary(line, out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = code_group_rows(spark, data_dir, "diagnosis")
    return lb.multi_hot(rows, lb.label_space(rows))


# --- evaluation ---------------------------------------------------------------

def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).predictions


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric bundle of every task, saved as ``(dataset, metric, value)`` rows."""
    from wardflow.sources.prediction_files import write_metrics
    prepared = _materialize(spark, mt.prepared(_predictions(spark, data_dir)), "prepared_predictions")
    bundle = mt.evaluate_prepared(prepared)
    out = new_output_dir(spark, "metrics")
    write_metrics(bundle, out)
    return (spark.read.parquet(out)
            .select(F.col("dataset").alias("task"), "metric", "value"))


def binary_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.binary_auroc(_predictions(spark, data_dir))


def multilabel_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.multilabel_auroc(_predictions(spark, data_dir))


def multiclass_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.multiclass_auroc(_predictions(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.accuracy(_predictions(spark, data_dir))


def f1_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.f1_scores(_predictions(spark, data_dir))


def matthews_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.matthews_correlation(_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.classification_report(_predictions(spark, data_dir))


def mean_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.mean_loss(_predictions(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.regression_metrics(_predictions(spark, data_dir))


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.decision_thresholds(_predictions(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.class_weights(_predictions(spark, data_dir))


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.class_probabilities(_predictions(spark, data_dir))


def label_subset_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.label_subset_metrics(_predictions(spark, data_dir))


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability vectors per example, also written as one text line per example per task folder."""
    from wardflow.sources.prediction_files import write_probability_lines
    vectors = mt.probability_vectors(_predictions(spark, data_dir))
    out = new_output_dir(spark, "predictions")
    vectors.write.mode("errorifexists").parquet(out + "/vectors")
    written = spark.read.parquet(out + "/vectors")
    write_probability_lines(written, out + "/lines")
    return written


# --- shared helpers -------------------------------------------------------------

def _materialize(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once as Parquet under a fresh folder and return the written table.

    Exports derived from a result (text files, counts) then read the table
    instead of recomputing its plan, and the lineage is cut at a shared,
    durable folder.
    """
    out = new_output_dir(spark, name)
    rows.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def _pairs_with_text_files(spark: SparkSession, rows: DataFrame, name: str, order_col: str = "doc_id") -> DataFrame:
    """Materialize pair rows and write their pair text, one folder per split."""
    from wardflow.sources import pair_text as pt
    table = _materialize(spark, rows, name)
    out = new_output_dir(spark, name + "_text")
    pt.write_pair_text(table, out, "admission", "discharge", order_col=order_col, split_col="split")
    return table


# --- corpora --------------------------------------------------------------------

def route_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import corpora as cp
    return cp.route_sections(Tables(spark, data_dir).transcriptions)


def transcription_pair_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcription pairs; the 15% holdout is drawn over all samples before routing."""
    from wardflow.operators import corpora as cp
    docs = sp.holdout_split(Tables(spark, data_dir).transcriptions, "doc_id", 0.15)
    return cp.route_sections(docs, keep=["split"]).select("doc_id", "admission", "discharge", "split")


def transcription_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs_with_text_files(spark, transcription_pair_rows(spark, data_dir), "transcription_pairs")


def route_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import corpora as cp
    return cp.route_by_keywords(Tables(spark, data_dir).annotated_docs)


def has_admission_section(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import corpora as cp
    return cp.has_admission_section(Tables(spark, data_dir).annotated_docs)


def article_pair_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import corpora as cp
    return cp.article_pairs(Tables(spark, data_dir).annotated_docs,
                            holdout=lambda d: sp.holdout_split(d, "doc_id", 0.15)) \
        .select("doc_id", "admission", "discharge", "split")


def article_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs_with_text_files(spark, article_pair_rows(spark, data_dir), "article_pairs")


def label_excerpts(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import corpora as cp
    return cp.label_excerpts(Tables(spark, data_dir).annotated_docs)


def _corpus_holdout(spark: SparkSession, data_dir: str, corpus: str) -> DataFrame:
    docs = Tables(spark, data_dir).annotated_docs.where(F.col("corpus") == corpus).select("doc_id")
    return sp.holdout_split(docs, "doc_id", 0.15)


def encyclopedia_pair_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import corpora as cp
    pairs = cp.encyclopedia_pairs(Tables(spark, data_dir).annotated_docs)
    return pairs.join(_corpus_holdout(spark, data_dir, "encyclopedia"), "doc_id") \
        .select("doc_id", "admission", "discharge", "split")


def encyclopedia_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs_with_text_files(spark, encyclopedia_pair_rows(spark, data_dir), "encyclopedia_pairs")


def qa_pair_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import corpora as cp
    pairs = cp.qa_pairs(Tables(spark, data_dir).annotated_docs)
    return pairs.join(_corpus_holdout(spark, data_dir, "qa"), "doc_id") \
        .select("doc_id", "admission", "discharge", "split")


def qa_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question-answer pairs, boilerplate removed in the written pair text."""
    from wardflow.operators import corpora as cp
    from wardflow.sources import pair_text as pt
    table = _materialize(spark, qa_pair_rows(spark, data_dir), "qa_pairs")
    cleaned = cp.remove_boilerplate(table).join(table.select("doc_id", "split"), "doc_id")
    pt.write_pair_text(cleaned, new_output_dir(spark, "qa_pairs_text"), order_col="doc_id", split_col="split")
    return table


def remove_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import corpora as cp
    return cp.remove_boilerplate(cp.qa_pairs(Tables(spark, data_dir).annotated_docs))


def strip_leading_question(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import corpora as cp
    return cp.strip_leading_question(Tables(spark, data_dir).annotated_docs)


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import corpora as cp
    return cp.normalize_whitespace(Tables(spark, data_dir).annotated_docs)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.holdout_split(Tables(spark, data_dir).transcriptions.select("doc_id"), "doc_id", 0.15)


# --- records --------------------------------------------------------------------

def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import records as rc
    return rc.parse_records(Tables(spark, data_dir).record_files)


def read_xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records; files that are not well-formed are written to a quarantine table."""
    parsed = _materialize(spark, parsed_records(spark, data_dir), "records")
    bad = parsed.where(F.col("error").isNotNull()).select("set_name", "file_name", "error")
    bad.write.mode("errorifexists").parquet(new_output_dir(spark, "records_quarantine"))
    return parsed.where(F.col("error").isNull()).select("set_name", "id", "note", "tags")


def risk_factor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import records as rc
    return lb.risk_factor_labels(rc.read_xml_records(Tables(spark, data_dir).record_files))


def read_heading_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed heading lines; the number of malformed ones is recorded beside the result."""
    from wardflow.operators import records as rc
    parsed = _materialize(spark, rc.parse_heading_lines(Tables(spark, data_dir).heading_spans), "heading_lines")
    (parsed.groupBy(F.col("ok").alias("well_formed")).count()
     .write.mode("errorifexists").parquet(new_output_dir(spark, "heading_lines_report")))
    return parsed.where("ok").select("set_name", "file_name", "span_start", "span_end", "heading")


def normalize_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import records as rc
    return rc.normalize_headings(rc.read_heading_spans(Tables(spark, data_dir).heading_spans))


def section_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import records as rc
    return rc.section_spans(rc.read_heading_spans(Tables(spark, data_dir).heading_spans)) \
        .select("set_name", "file_name", "span_start", "sec_start", "sec_end")


def slice_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import records as rc
    t = Tables(spark, data_dir)
    spans = rc.section_spans(rc.read_heading_spans(t.heading_spans))
    return rc.slice_sections(spans, rc.read_xml_records(t.record_files)) \
        .select("set_name", "file_name", "span_start", "body")


def _heading_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import records as rc
    t = Tables(spark, data_dir)
    return rc.heading_sections(t.heading_spans, rc.read_xml_records(t.record_files))


def span_admission_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import records as rc
    return rc.span_admission_notes(_heading_sections(spark, data_dir))


def span_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record pairs split 70/10/20 by patient, written per split as quoted CSV."""
    from wardflow.operators import records as rc
    pairs = rc.span_pairs(_heading_sections(spark, data_dir))
    split = sp.split_by_patient(pairs, patient_col="patient", group_cols=["set_name"])
    columns = ["set_name", "id", "patient", "admission", "discharge"]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    out = tf.write_task_splits(split, new_output_dir(spark, "span_pairs"), columns)
    return tf.read_task_splits(spark, out, schema)


def split_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import records as rc
    files = Tables(spark, data_dir).record_files.select("path", "set_name",
                                                         rc.patient_of("file_name").alias("patient"))
    return sp.split_by_patient(files, patient_col="patient", group_cols=["set_name"]) \
        .select("path", "patient", "split")


def sentences_to_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import records as rc
    known = list(dict.fromkeys([*rc.SENTENCE_ADMISSION, *rc.SENTENCE_DISCHARGE]))
    return rc.sentences_to_sections(Tables(spark, data_dir).sentence_labels, known)


def sentence_pair_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import records as rc
    pairs = rc.sentence_pairs(Tables(spark, data_dir).sentence_labels)
    return sp.holdout_split(pairs, ["set_name", "id"], 0.15) \
        .select("set_name", "id", "admission", "discharge", "split")


def sentence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs_with_text_files(spark, sentence_pair_rows(spark, data_dir), "sentence_pairs", order_col="id")


def sentence_pairs_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs in the training and validation files of the sentence pairs; a split without pairs counts 0."""
    counts = sentence_pairs(spark, data_dir).groupBy("split").agg(F.count(F.lit(1)).alias("pairs"))
    splits = spark.createDataFrame([("train",), ("val",)], "split string")
    return splits.join(counts, "split", "left").select("split", F.coalesce("pairs", F.lit(0)).alias("pairs"))


def risk_factor_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled admission sentences per record, written as one quoted CSV."""
    from wardflow.operators import records as rc
    t = Tables(spark, data_dir)
    rows = rc.risk_factor_task(t.sentence_labels, rc.read_xml_records(t.record_files))
    out = new_output_dir(spark, "risk_factor_task")
    rows.write.mode("errorifexists").options(**tf.CSV_OPTIONS).csv(out)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["set_name", "patient_id", "text", "labels"]])
    return spark.read.options(**tf.CSV_READ_OPTIONS).schema(schema).csv(out)


# --- pretraining samples --------------------------------------------------------

def _routed_transcriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import corpora as cp
    return cp.route_sections(Tables(spark, data_dir).transcriptions)


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import samples as sm
    return sm.tokenize_pairs(_routed_transcriptions(spark, data_dir))


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import samples as sm
    return sm.token_vocabulary(sm.tokenize_pairs(_routed_transcriptions(spark, data_dir)).select("tokens"))


def even_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import samples as sm
    return sm.even_chunks(sm.tokenize_pairs(_routed_transcriptions(spark, data_dir)))


def all_chunk_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import samples as sm
    return sm.all_chunk_pairs(sm.chunk_counts(_routed_transcriptions(spark, data_dir)))


def aligned_chunk_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import samples as sm
    return sm.aligned_chunk_pairs(sm.chunk_counts(_routed_transcriptions(spark, data_dir)))


def negative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import samples as sm
    counts = sm.chunk_counts(_routed_transcriptions(spark, data_dir))
    return sm.negative_pairs(sm.aligned_chunk_pairs(counts), counts)


def _token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import samples as sm
    routed = _routed_transcriptions(spark, data_dir)
    return routed.select("doc_id", sm.tokens("admission").alias("adm_tokens"),
                         sm.tokens("discharge").alias("dis_tokens"))


def truncate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import samples as sm
    return sm.truncate_pairs(_token_pairs(spark, data_dir))


def encode_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import samples as sm
    vocab = _materialize(spark, token_vocabulary(spark, data_dir), "token_vocabulary")
    return sm.encode_pairs(sm.truncate_pairs(_token_pairs(spark, data_dir)), vocab)


def pretraining_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded positive and negative matching samples of the transcription pairs, written as Parquet."""
    from wardflow.operators import samples as sm
    return _materialize(spark, sm.pretraining_samples(_routed_transcriptions(spark, data_dir)),
                        "pretraining_samples")


def sequence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import samples as sm
    return sm.sequence_stats(note_pair_rows(spark, data_dir))


# --- audits ---------------------------------------------------------------------

def notes_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined notes with their first failing reason, written with a per-reason count table."""
    from wardflow.operators import audits as au
    t = Tables(spark, data_dir)
    bad = _materialize(spark, au.notes_validation(t.notes, t.admissions), "notes_quarantine")
    au.reason_counts(bad).write.mode("errorifexists").parquet(new_output_dir(spark, "notes_quarantine_counts"))
    return bad


def code_patient_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import audits as au
    return au.code_patient_counts_approx(Tables(spark, data_dir).diagnoses)


def note_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import audits as au
    return au.note_length_quantiles(Tables(spark, data_dir).notes)


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and stays after each step of the mortality build."""
    from wardflow.operators import audits as au
    t = Tables(spark, data_dir)
    step1 = ch.exclude_newborns(t.notes, t.admissions)
    # Later steps start from saved rows, so that each step is computed once.
    step2 = _materialize(spark, ch.discharge_summaries(step1), "funnel_summaries")
    step3 = ch.dedupe_latest_text(step2)
    step4 = ch.merge_addenda(step3)
    step5 = _materialize(spark, ch.build_cohort(t.notes, t.admissions), "funnel_cohort")
    step6 = sc.admission_note(step5)
    step7 = mortality_rows(spark, data_dir).withColumnRenamed("id", "hadm_id")
    steps = [(1, "exclude_newborns", step1), (2, "discharge_summaries", step2), (3, "dedupe_latest_text", step3),
             (4, "merge_addenda", step4), (5, "build_cohort", step5), (6, "admission_note", step6),
             (7, "mortality_task", step7)]
    out = None
    for no, name, df in steps:
        one = au.count_step(no, name, df)
        out = one if out is None else out.unionByName(one)
    return out.select(F.col("step_no").cast("int"), "step", "rows", "stays")


def task_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    from wardflow.operators import audits as au
    parts = [au.label_distribution(mortality_rows(spark, data_dir), "mortality_task", "hospital_expire_flag"),
             au.label_distribution(length_of_stay_rows(spark, data_dir), "length_of_stay_task", "los_label"),
             au.label_distribution(code_group_rows(spark, data_dir, "diagnosis"), "diagnosis_task", "short_codes",
                                   multi=True),
             au.label_distribution(code_group_rows(spark, data_dir, "procedure"), "procedure_task", "short_codes",
                                   multi=True)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- combined pretraining corpus --------------------------------------------------

def combine_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pair corpora per split in one shuffled set, duplicates kept, with one pair text file per split.

    Stay pairs of train patients take a holdout of their own (0.5%), so no
    stay of a validation or test patient enters pretraining.
    """
    from wardflow.sources import pair_text as pt
    notes = (note_pair_rows(spark, data_dir).where(F.col("split") == "train")
             .select("id", "text_admission", "text_discharge"))
    notes = sp.holdout_split(notes, "id", 0.005)
    parts = [notes.select(F.lit("note_pairs").alias("source"), F.col("id").cast("string").alias("source_id"),
                          F.col("text_admission").alias("admission"), F.col("text_discharge").alias("discharge"),
                          "split", F.lit("").alias("set_name"))]
    for name, rows in [("transcription_pairs", transcription_pair_rows(spark, data_dir)),
                       ("article_pairs", article_pair_rows(spark, data_dir)),
                       ("encyclopedia_pairs", encyclopedia_pair_rows(spark, data_dir)),
                       ("qa_pairs", qa_pair_rows(spark, data_dir))]:
        parts.append(rows.select(F.lit(name).alias("source"), F.col("doc_id").cast("string").alias("source_id"),
                                 "admission", "discharge", "split", F.lit("").alias("set_name")))
    sent = sentence_pair_rows(spark, data_dir)
    parts.append(sent.select(F.lit("sentence_pairs").alias("source"),
                             F.col("id").cast("string").alias("source_id"), "admission", "discharge", "split",
                             "set_name"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    flat = union.select("source", "source_id", F.translate("admission", "\n", " ").alias("admission"),
                        F.translate("discharge", "\n", " ").alias("discharge"), "split", "set_name")
    # Two record sets may use the same id, so the set breaks ties of the shuffle.
    shuffled = sp.seeded_shuffle(flat, key_cols=("source", "source_id", "set_name"), partition_cols=("split",))
    table = _materialize(spark, shuffled, "combined_pairs")
    pt.write_pair_text(table, new_output_dir(spark, "combined_pairs_text"), order_col="ordinal", split_col="split")
    return table.select("source", "source_id", "admission", "discharge", "split")


# --- models -----------------------------------------------------------------------

def train_classifier(spark: SparkSession, data_dir: str, task: str = "mortality_task") -> DataFrame:
    """Test predictions of a class-weighted text classifier; the model and metric bundle are saved."""
    from wardflow.operators import models as md
    from wardflow.sources.prediction_files import write_metrics
    rows, label_col, n_classes, short = (
        (mortality_rows(spark, data_dir), "hospital_expire_flag", 2, "mp") if task == "mortality_task"
        else (length_of_stay_rows(spark, data_dir), "los_label", 4, "los"))
    rows = _materialize(spark, rows, task + "_rows")
    out = new_output_dir(spark, "classifier")
    preds, _ = md.train_classifier(rows, label_col, n_classes, out + "/model")
    table = _materialize(spark, preds, "classifier_predictions")
    bundle = mt.evaluate(table.select(F.lit(short).alias("task"), F.col("id").alias("example_id"), "label", "y",
                                      "score", "pred"))
    write_metrics(bundle, out + "/metrics")
    return table


def train_multilabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions for every label of the diagnosis task, from saved factors of labels and terms."""
    from wardflow.operators.label_factors import train_label_factors
    rows = _materialize(spark, code_group_rows(spark, data_dir, "diagnosis"), "diagnosis_rows")
    out = new_output_dir(spark, "multilabel")
    return _materialize(spark, train_label_factors(rows, model_path=out + "/model"), "multilabel_predictions")


def train_pair_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored validation samples of the chunk matcher; the model and its accuracy are saved."""
    from wardflow.operators import models as md
    pairs = _materialize(spark, note_pair_rows(spark, data_dir), "note_pair_rows")

    def side(split: str) -> DataFrame:
        return (pairs.where(F.col("split") == split)
                .select(F.col("id").alias("doc_id"), F.col("text_admission").alias("admission"),
                        F.col("text_discharge").alias("discharge")).dropDuplicates(["doc_id"]))
    out = new_output_dir(spark, "pair_matcher")
    scored, acc = md.train_pair_matcher(side("train"), side("val"), out + "/model")
    spark.createDataFrame([(acc,)], "accuracy double").write.parquet(out + "/accuracy")
    return _materialize(spark, scored, "pair_matcher_predictions")


def tune_classifier(spark: SparkSession, data_dir: str, n_settings: int = 20, seed: int = 123) -> DataFrame:
    """Random search over classifier settings on the mortality task; the best one is refitted and saved."""
    from wardflow.operators import models as md
    rows = _materialize(spark, mortality_rows(spark, data_dir), "mortality_rows")
    out = new_output_dir(spark, "tuning")
    return md.tune_classifier(rows, "hospital_expire_flag", n_settings, seed, model_path=out + "/best")
