"""Keep the cohort table current while notes arrive as a stream.

Notes are read with Structured Streaming from a landing folder of Parquet
files (declared schema, a bounded number of files per micro-batch).  Each
micro-batch is merged into the cohort by ``hadm_id``:

* its candidate summaries (newborn stays excluded, discharge summaries only)
  are appended to a candidate log;
* the stays it touches are the stays of its candidates plus every earlier
  stay holding one of its texts (a text that reappears later moves to the
  later note);
* those stays are rebuilt from the log with the batch cohort operators and
  written as upserts (or deletes) tagged with the batch id.

The cohort table is the change log read back: per ``hadm_id`` the row of the
latest batch, unless that row is a delete.  Every write goes to a fresh
folder and a batch counts only once its commit marker is written, so a
restart that replays a batch neither loses nor double-applies notes; the
streaming checkpoint records which input files each batch consumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators import cohort as ch
from wardflow.sources.tables import SCHEMAS

COHORT_COLUMNS = ["hadm_id", "row_id", "subject_id", "chartdate", "text"]
_COMMIT_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("run", T.StringType())])


class CohortLog:
    """The candidate log, the change log and the commit markers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folder(self, kind: str, batch: int, run: str) -> str:
        return f"{self.root}/{kind}/batch={batch:012d}-{run}"

    def committed(self, before: int | None = None) -> list[tuple[int, str]]:
        """``(batch, run)`` of committed batches (one run per batch), optionally only those before ``before``."""
        try:
            marks = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/commits/*")
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return []
            raise
        rows = marks.groupBy("batch").agg(F.min("run").alias("run")).collect()
        out = sorted((r["batch"], r["run"]) for r in rows)
        return [x for x in out if before is None or x[0] < before]

    def _read(self, kind: str, runs: list[tuple[int, str]], schema: T.StructType) -> DataFrame:
        paths = [self._folder(kind, b, r) for b, r in runs]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def candidates(self, runs: list[tuple[int, str]]) -> DataFrame:
        return self._read("candidates", runs, CANDIDATE_SCHEMA)

    def changes(self, runs: list[tuple[int, str]]) -> DataFrame:
        return self._read("changes", runs, CHANGE_SCHEMA)

    def write(self, kind: str, batch: int, run: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(self._folder(kind, batch, run))

    def commit(self, batch: int, run: str) -> None:
        self.spark.createDataFrame([(batch, run)], _COMMIT_SCHEMA).coalesce(1) \
            .write.mode("errorifexists").json(self._folder("commits", batch, run))

    def cohort(self) -> DataFrame:
        """The current cohort: the latest change per stay, deletes removed."""
        changes = self.changes(self.committed())
        latest = changes.groupBy("hadm_id").agg(F.max_by(F.struct(*COHORT_COLUMNS[1:], "deleted"), "batch")
                                                .alias("c"))
        return latest.where(~F.col("c.deleted")).select("hadm_id", *[F.col("c." + c).alias(c)
                                                                     for c in COHORT_COLUMNS[1:]])


_SUMMARY = [f for f in SCHEMAS["notes"].fields if f.name in ch.SUMMARY_COLUMNS]
CANDIDATE_SCHEMA = T.StructType(sorted(_SUMMARY, key=lambda f: ch.SUMMARY_COLUMNS.index(f.name))
                                + [T.StructField("text_key", T.StringType())])
CHANGE_SCHEMA = T.StructType([f for f in SCHEMAS["notes"].fields if f.name in COHORT_COLUMNS[:4]]
                             + [T.StructField("text", T.StringType()), T.StructField("deleted", T.BooleanType()),
                                T.StructField("batch", T.LongType())])


def candidate_summaries(notes: DataFrame, admissions: DataFrame) -> DataFrame:
    """Discharge summaries of non-newborn stays with the digest of their text."""
    summaries = ch.discharge_summaries(ch.exclude_newborns(notes, admissions))
    return summaries.select(*ch.SUMMARY_COLUMNS, F.sha2("text", 256).alias("text_key"))


def stay_changes(earlier: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
    """Upserts and deletes of the stays that ``batch`` candidates touch, given the ``earlier`` log."""
    log = earlier.unionByName(batch)
    keys = batch.select("text_key").distinct()
    touched = (batch.select("hadm_id")
               .unionByName(log.join(keys, "text_key", "left_semi").select("hadm_id"))
               .distinct())
    own_keys = log.join(touched, "hadm_id", "left_semi").select("text_key").distinct()
    rivals = log.join(own_keys, "text_key", "left_semi").drop("text_key")
    kept = ch.dedupe_latest_text(rivals).join(touched, "hadm_id", "left_semi")
    rebuilt = ch.cohort_from_kept(kept)
    return (touched.join(rebuilt, "hadm_id", "left")
            .select(*[F.col(c) for c in COHORT_COLUMNS[:4]], "text",
                    F.col("row_id").isNull().alias("deleted"), F.lit(batch_id).cast("bigint").alias("batch")))


def merge_batch(log: CohortLog, notes: DataFrame, admissions: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch: log its candidates, write the changes of touched stays, commit."""
    run = uuid.uuid4().hex
    log.write("candidates", batch_id, run, candidate_summaries(notes, admissions))
    earlier = log.candidates(log.committed(before=batch_id))
    batch = log.spark.read.schema(CANDIDATE_SCHEMA).parquet(log._folder("candidates", batch_id, run))
    log.write("changes", batch_id, run, stay_changes(earlier, batch, batch_id))
    log.commit(batch_id, run)


def refresh_cohort(spark: SparkSession, landing: str, admissions: DataFrame, root: str,
                   files_per_batch: int = 1) -> DataFrame:
    """Consume every note file in ``landing`` and return the cohort table kept under ``root``.

    ``root`` holds the logs and the streaming checkpoint; running again with
    the same ``root`` resumes where the last run stopped.
    """
    log = CohortLog(spark, root)
    stream = (spark.readStream.schema(SCHEMAS["notes"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: merge_batch(log, df, admissions, batch_id))
             .option("checkpointLocation", f"{log.root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return log.cohort()
