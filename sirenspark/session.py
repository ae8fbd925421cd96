"""Session settings and the shared work folder.

Jobs that must cut a long lineage or keep intermediate tables write them
under the folder named by ``spark.checkpoint.dir``. On a cluster that is a
shared file system; the library invents a folder only for a local-mode
session that names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution for skewed keys and
# small shuffles, UTC for all timestamps, no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sirenspark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Read from the running session: the SparkContext checkpoint folder, else
    the ``spark.checkpoint.dir`` setting. A local-mode session with neither
    gets a scratch folder; on a cluster it raises, since a machine-local
    folder would not be seen by the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            # A single-machine session has no shared folder to name; its own
            # scratch folder is the shared folder.
            root = tempfile.mkdtemp(prefix="sirenspark-ckpt-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(e.g. SparkContext.setCheckpointDir) before running jobs")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder, one folder per name part."""
    return "/".join([checkpoint_root(spark), "sirenspark", *parts])


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the checkpoint folder."""
    return work_path(spark, "work", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the work folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written
    table, not from the raw inputs) and gives the optimizer exact file
    statistics for join planning.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
