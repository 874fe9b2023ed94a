"""Declared schemas of the hospital tables and corpora, and a Parquet loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ANNOTATION = T.StructType([
    T.StructField("begin", T.IntegerType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("section_heading", T.StringType()),
    T.StructField("section_label", T.StringType()),
    T.StructField("aspect", T.StringType()),
    T.StructField("focus", T.StringType()),
])

_SECTION = T.StructType([
    T.StructField("heading", T.StringType()),
    T.StructField("content", T.StringType()),
])


SCHEMAS: dict[str, T.StructType] = {
    "notes": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("chartdate", T.DateType()),
        T.StructField("charttime", T.TimestampNTZType()),
        T.StructField("storetime", T.TimestampNTZType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("cgid", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
    "admissions": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("admittime", T.TimestampNTZType()),
        T.StructField("dischtime", T.TimestampNTZType()),
        T.StructField("deathtime", T.TimestampNTZType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("discharge_location", T.StringType()),
        T.StructField("insurance", T.StringType()),
        T.StructField("hospital_expire_flag", T.IntegerType()),
    ]),
    "diagnoses": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("seq_num", T.IntegerType()),
        T.StructField("icd9_code", T.StringType()),
    ]),
    "code_titles": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("icd9_code", T.StringType()),
        T.StructField("short_title", T.StringType()),
        T.StructField("long_title", T.StringType()),
    ]),
    "patient_splits": T.StructType([
        T.StructField("subject_id", T.LongType()),
        T.StructField("split", T.StringType()),
    ]),
    "transcriptions": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("sample_name", T.StringType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("sections", T.ArrayType(_SECTION)),
    ]),
    "annotated_docs": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("annotations", T.ArrayType(_ANNOTATION)),
    ]),
    "record_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("set_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
    ]),
    "heading_spans": T.StructType([
        T.StructField("set_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "sentence_labels": T.StructType([
        T.StructField("set_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("section", T.StringType()),
        T.StructField("sentence", T.StringType()),
    ]),
    "predictions": T.StructType([
        T.StructField("task", T.StringType()),
        T.StructField("example_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("pred", T.IntegerType()),
    ]),
}
SCHEMAS["procedures"] = SCHEMAS["diagnoses"]

ANNOTATION_TYPE = _ANNOTATION
SECTION_TYPE = _SECTION


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (one Parquet file or folder per table).

    Columns keep their declared types; a job selects what it needs and
    Catalyst prunes the rest at the scan.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).notes`` reads ``notes``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.data_dir, name)
        return self._cache[name]
