"""Cut a plan's lineage with a table in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardflow.session import new_output_dir


_ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def saved(df: DataFrame, name: str, arrow_rows: int | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Later steps start from the written files, so a lost executor costs only
    the tasks it was running, and several consumers do not repeat the work.
    Wide rows fill a lot of memory on their way to Python; ``arrow_rows``
    sets how many of them go at once during this write.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    before = spark.conf.get(_ARROW_ROWS)
    spark.conf.set(_ARROW_ROWS, arrow_rows or before)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_ARROW_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)
