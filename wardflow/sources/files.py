"""Readers for exported hospital tables, JSON corpora and heading lists.

All readers declare their schema (nothing is inferred) and keep what does
not parse apart instead of failing the job or silently dropping it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.sources.tables import ANNOTATION_TYPE, SCHEMAS

# Options of the quoted CSV exchange format: every field quoted, quotes
# doubled, multi-line fields, nothing trimmed.  An empty unquoted field is
# null and an empty quoted one the empty string: the parser hands an unquoted
# empty field over as ``nullValue``, so that is set to a marker no field holds.
NULL_MARKER = "\u0000null\u0000"
CLINICAL_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}
CORRUPT = "_corrupt_record"


def parse_clinical_csv(spark: SparkSession, path: str, table: str = "notes",
                       schema: T.StructType | None = None) -> DataFrame:
    """Parse a quoted CSV export with the declared schema of ``table`` plus ``_corrupt_record``.

    ``_corrupt_record`` holds the raw record of a row that did not parse.
    Spark refuses queries on raw CSV that touch only that column, so save
    the parsed table (``save_parsed``) before counting rejects.  Multi-line
    CSV cannot be split inside a file, so each file is one task; convert
    large exports to Parquet once.
    """
    declared = schema or SCHEMAS[table]
    with_corrupt = T.StructType(list(declared.fields) + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.options(**CLINICAL_CSV_OPTIONS).option("columnNameOfCorruptRecord", CORRUPT)
            .schema(with_corrupt).csv(path))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)`` of a saved parsed table: typed rows, and raw records that failed."""
    rows = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    rejected = parsed.where(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return rows, rejected


CORPUS_DOCUMENT = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("annotations", T.ArrayType(ANNOTATION_TYPE)),
])


def read_json_corpus(spark: SparkSession, paths: Sequence[str], documents_key: str = "documents") -> DataFrame:
    """Read JSON files each holding an array of documents, or an object with the array under ``documents_key``.

    Spark's multi-line JSON reader makes each element of a top-level array a
    row; a wrapped file gives one row whose ``documents_key`` array is
    exploded.  One declared schema covers both shapes; missing fields are
    null and annotation order is kept.
    """
    both = T.StructType(list(CORPUS_DOCUMENT.fields)
                        + [T.StructField(documents_key, T.ArrayType(CORPUS_DOCUMENT))])
    raw = spark.read.schema(both).option("multiLine", "true").option("mode", "PERMISSIVE").json(list(paths))
    fields = [f.name for f in CORPUS_DOCUMENT.fields]
    plain = raw.where(F.col(documents_key).isNull()).select(*fields)
    wrapped = raw.where(F.col(documents_key).isNotNull()).select(F.explode(documents_key).alias("d")) \
        .select(*[F.col("d." + f).alias(f) for f in fields])
    return plain.unionByName(wrapped)


def read_lookup_lists(spark: SparkSession, sides: dict[str, str], require_disjoint: bool = True) -> DataFrame:
    """Read one list file per side (one entry per line) into distinct ``(side, heading)`` rows.

    Trailing white space is removed and empty lines dropped.  When
    ``require_disjoint`` is set, a heading on two sides raises ``ValueError``.
    """
    parts = [spark.read.text(path).select(F.lit(side).alias("side"),
                                          F.regexp_replace("value", r"(?U)\s+$", "").alias("heading"))
             for side, path in sides.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.where(F.col("heading") != "").distinct()
    if require_disjoint:
        clash = (rows.groupBy("heading").agg(F.countDistinct("side").alias("n"))
                 .where(F.col("n") > 1).limit(5).collect())
        if clash:
            raise ValueError("headings on more than one side: " + ", ".join(r["heading"] for r in clash))
    return rows
