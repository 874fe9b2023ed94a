"""The plain pair text format of the pretraining side.

A record is the admission text, a line ``[SEP]``, the discharge text and a
blank line: ``admission\\n[SEP]\\ndischarge\\n\\n``.  Writers flatten newlines
inside texts to spaces so a blank line always ends a record.  The reader
splits files at blank lines (Spark's ``lineSep``), so records are read in
parallel however large a file is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEP_LINE = "[SEP]"
RECORD_END = "\n\n"


def _flat(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(F.coalesce(col, F.lit("")), "\n", " ")


def pair_record(admission: str | Column, discharge: str | Column) -> Column:
    """One record: flattened admission, ``\\n[SEP]\\n``, flattened discharge, blank line."""
    return F.concat(_flat(admission), F.lit("\n" + SEP_LINE + "\n"), _flat(discharge), F.lit(RECORD_END))


def write_pair_text(pairs: DataFrame, path: str, admission: str = "admission", discharge: str = "discharge",
                    order_col: str | None = None, split_col: str | None = None) -> str:
    """Write ``pairs`` as pair text under ``path`` (one folder per split when ``split_col`` is given).

    Each record is one text value whose own trailing blank line ends it, so
    the part files concatenate to the format.  ``order_col`` fixes the order
    of records inside the written files.
    """
    body = F.concat(_flat(admission), F.lit("\n" + SEP_LINE + "\n"), _flat(discharge), F.lit("\n"))
    cols = [body.alias("value")] + ([F.col(split_col)] if split_col else [])
    df = pairs
    if order_col:
        keys = ([split_col] if split_col else []) + [order_col]
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = df.select(*cols).write.mode("errorifexists").option("lineSep", "\n")
    if split_col:
        writer = writer.partitionBy(split_col)
    writer.text(path)
    return path


def read_pair_text(spark: SparkSession, path: str, min_records: int = 2) -> DataFrame:
    """Read pair text files into ``(admission, discharge)`` rows.

    Records end at a blank line; a final record without one is kept.  Every
    line of a side is kept, joined by ``\\n``.  Records lacking a side are
    skipped.  Raises ``ValueError`` when ``path`` (a file, or the part
    files of one written dataset) holds fewer than ``min_records`` records:
    negatives are drawn from other documents, so one record is no corpus.
    """
    raw = (spark.read.option("lineSep", RECORD_END).text(path)
           .select(F.col("_metadata.file_path").alias("file"),
                   F.regexp_replace("value", r"^\n+|\n+$", "").alias("record"))
           .where(F.col("record") != ""))
    parts = raw.select("file", F.split("record", r"\n\[SEP\]\n", 2).alias("p"))
    pairs = parts.select("file", F.try_element_at("p", F.lit(1)).alias("admission"),
                         F.try_element_at("p", F.lit(2)).alias("discharge"))
    good = pairs.where((F.size(F.array_compact(F.array("admission", "discharge"))) == 2)
                       & (F.col("admission") != "") & (F.col("discharge") != ""))
    n = good.limit(min_records).count()
    if n < min_records:
        raise ValueError(f"pair text at {path} holds fewer than {min_records} records")
    return good.select("admission", "discharge")
