"""Spark session settings the jobs rely on.

Jobs never create their own session; callers pass one in.  ``build_session``
is a convenience for command-line runs and tests, and ``scratch_dir`` resolves
the shared folder used for checkpoints and intermediate tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC rendering of instants, adaptive execution
# (runtime broadcast conversion, partition coalescing, skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Without a record of where each column was built in Python, plans are built faster.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "assay", shuffle_partitions: int = 8,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``; every machine of the cluster must reach it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder when the session is built")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Have the session hand at most ``rows`` rows at once to Python functions; a lower setting stays.

    A batch is held by the executor and by its Python worker, several times
    over, so Spark's 10,000 rows are too many where each has a whole text.
    Functions over texts call this before they return a plan, which may run
    later, so the setting isn't taken back.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:  # 0 and below: no limit
        spark.conf.set(setting, str(rows))
