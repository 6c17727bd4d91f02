"""Session and scratch-space helpers.

Jobs that write intermediate or output tables need a folder that every executor can
reach. On a cluster that is the shared folder named by ``spark.checkpoint.dir``; it
is read from the session and never replaced. Only a local session without that
setting gets a private folder of its own, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Spark removes checkpoint files itself once their frames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    ``spark.checkpoint.dir`` wins. A local session without it gets a new private
    folder; any other session must be configured with a shared folder.
    """
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if context is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        return root.rstrip("/")
    root = context.getConf().get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if not root:
        if current:
            root = current
        elif context.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="strata-checkpoint-")
        else:
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
    if not current:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/strata-runs/{job}/{uuid.uuid4().hex}"
