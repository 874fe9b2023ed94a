"""Delete later copies of line runs that repeat within or across documents.

Documents are sequences of lines.  Prefix doubling ranks the suffixes of all
sequences: a suffix' rank by its first ``2 h`` lines is the rank of a pair, that
of its first ``h`` lines and that of the ``h`` lines after them.  Two suffixes lie in one
longest-common-prefix interval of a given depth exactly when two overlapping
ranks that cover this depth agree.  Built-in DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.storage import saved
from wardflow.operators.splits import global_rank

MIN_WORDS = 50
_END = -(1 << 63)


def _repeated_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines that occur more than once: ``doc``, ``place`` among non-blank lines, ``line``, hash ``rank``, ``words``."""
    lines = F.transform(F.split(F.col(text_col), "\n"),
                        lambda x, i: F.struct(i.alias("line"), F.trim(F.translate(x, "\t\r", "  ")).alias("text")))
    rows = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.filter(lines, lambda x: x["text"] != "")).alias(
        "place", "x"))
    rows = saved(rows.select("doc", "place", "x.line", F.xxhash64("x.text").alias("rank"),
                             F.regexp_count("x.text", F.lit(r"\S+")).alias("words")), "lines")
    often = rows.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    return rows.join(often, "rank")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """Places of later copies: ``doc``, ``place``, ``line`` and ``copy_of``, the document with the first copy.

    A suffix needs ``depth`` lines to reach ``min_words``, so ranks by more
    lines than the largest depth are never computed.  Every line of a longer repeated
    run lies in such a stretch, so the union of the stretches is the maximal run.
    """
    in_doc = Window.partitionBy("doc").orderBy("place")
    island = Window.partitionBy("doc", "island").orderBy("place")
    rows = _repeated_lines(docs, id_col, text_col).withColumn("island", F.col("place") - F.row_number().over(in_doc))
    before = F.coalesce(F.sum("words").over(island.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("before", before.cast("bigint"))
    by_words = Window.partitionBy("doc", "island").orderBy("before")
    total = F.sum("words").over(Window.partitionBy("doc", "island"))
    depth = F.count("*").over(by_words.rangeBetween(0, min_words - 1))
    rows = saved(rows.withColumn("depth", F.when(total - F.col("before") >= min_words, depth).cast("int"))
                 .drop("before", "words"), "suffixes")

    deepest = rows.agg(F.max("depth")).first()[0] or 0
    found, h = None, 1
    while h <= deepest:
        # Suffixes whose depth lies between h and 2h - 1 are compared by two ranks of h lines.
        covering = F.get(F.collect_list("rank").over(island.rowsBetween(0, h - 1)), F.col("depth") - h)
        keyed = (rows.withColumn("last", covering).where(F.col("depth").between(h, 2 * h - 1))
                 .select("doc", "place", "depth", "rank", "last"))
        first = keyed.groupBy("depth", "rank", "last").agg(
            F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        later = keyed.join(first, ["depth", "rank", "last"]).where(
            F.struct("doc", "place") > F.col("first")).select("doc", "place", "depth", "first")
        found = later if found is None else found.unionByName(later)
        if 2 * h <= deepest:
            pairs = rows.withColumn("next", F.coalesce(F.lead("rank", h).over(island), F.lit(_END)))
            names = global_rank(pairs.select("rank", "next").distinct(), ["rank", "next"], "name")
            rows = saved(pairs.join(names, ["rank", "next"]).drop("rank", "next")
                         .withColumnRenamed("name", "rank"), "suffixes")
        h *= 2
    if found is None:
        return rows.select("doc", "place", "line", F.col("doc").alias("copy_of")).limit(0)
    # A copy that overlaps the first one in its own document starts behind it.
    start = F.when(F.col("doc") == F.col("first.doc"), F.greatest("place", F.col("first.place") + F.col("depth"))
                   ).otherwise(F.col("place"))
    end = F.col("place") + F.col("depth") - 1
    covered = found.where(start <= end).select("doc", F.explode(F.sequence(start, end)).alias("place"),
                                               F.col("first.doc").alias("copy_of"))
    covered = covered.groupBy("doc", "place").agg(F.min("copy_of").alias("copy_of"))
    return covered.join(rows.select("doc", "place", "line"), ["doc", "place"])


def delete_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_words: int = MIN_WORDS) -> DataFrame:
    """Keep the first copy of every repeated run of at least ``min_words`` words and delete the others.

    Returns ``<id_col>``, the remaining ``text``, ``removed_lines`` and
    ``copies``: first and last line of each deleted run and the document that
    keeps it.  The first copy is the one with the smallest id, then the
    earliest place.  Lines are compared without white space at their ends;
    blank lines do not interrupt a run and go with it.  A null text stays null.
    """
    islands = Window.partitionBy("doc").orderBy("place")
    runs = (repeated_runs(docs, id_col, text_col, min_words)
            .withColumn("run", F.col("place") - F.row_number().over(islands))
            .groupBy("doc", "run").agg(F.min("line").alias("first_line"), F.max("line").alias("last_line"),
                                       F.min("copy_of").alias("copy_of"))
            .groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("first_line", "last_line", "copy_of")))
                                .alias("copies")))
    joined = docs.select(F.col(id_col), F.col(text_col).alias("text")).join(
        runs, F.col(id_col) == F.col("doc"), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.exists(
        "copies", lambda c: i.between(c["first_line"], c["last_line"]))), "\n")
    size = F.aggregate("copies", F.lit(0), lambda n, c: n + c["last_line"] - c["first_line"] + 1)
    return joined.select(id_col, F.when(F.col("copies").isNull(), F.col("text")).otherwise(kept).alias("text"),
                         F.coalesce(size, F.lit(0)).alias("removed_lines"), "copies")
