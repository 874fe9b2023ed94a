"""Session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from the
# measured shuffle sizes (a broadcast only once the build side is measured
# small), splits skewed partitions (one patient may hold a large share of
# stays) and coalesces small shuffle partitions.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "wardflow",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    On a cluster pass the cluster's master and size ``shuffle_partitions`` so a
    shuffle partition holds roughly 128-256 MB of the largest input.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(JOB_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh private folder, so tests and single-machine runs work.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        root = tempfile.mkdtemp(prefix="wardflow-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder name no earlier run has used, under the work root."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"
