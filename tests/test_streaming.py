"""The streamed cohort equals the batch cohort, across restarts and repeated delivery."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardflow.operators import cohort as ch
from wardflow.sources.tables import load
from wardflow.streaming.cohort_refresh import refresh_cohort


def test_stream_matches_batch_across_restart(spark, sf001, tmp_path):
    notes = load(spark, sf001, "notes")
    adm = load(spark, sf001, "admissions")
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "state")
    order = F.col("storetime").asc_nulls_last()
    ranked = notes.withColumn("_slice", F.when(F.col("storetime").isNull(), 3)
                              .otherwise(F.pmod(F.xxhash64("row_id"), F.lit(3))))
    for i in range(2):
        ranked.where(F.col("_slice") == i).drop("_slice").sort(order).coalesce(1).write.parquet(f"{landing}/s={i}")
    refresh_cohort(spark, landing + "/*", adm, root)
    for i in (2, 3):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{landing}/s={i}")
    # The same rows delivered a second time change nothing.
    notes.where(F.col("row_id") % 5 == 0).coalesce(1).write.parquet(f"{landing}/s=9")
    got = refresh_cohort(spark, landing + "/*", adm, root)
    want = ch.build_cohort(notes, adm)
    cols = ["hadm_id", "row_id", "subject_id", "chartdate", "text"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0
