"""Spark session defaults and the shared storage folder used by jobs that write tables.

Jobs in this library write intermediate and result tables (daily snapshots, bucketed facts,
stream checkpoints) under one shared folder. On a cluster that folder is the one the cluster
names in ``spark.checkpoint.dir``; it must be reachable from every executor, so a
machine-local temporary folder is only ever created for a local-mode session that has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a team would put in spark-defaults for these jobs: UTC dates, adaptive execution
# with skew-join splitting, sessions merged map-side before their shuffle (a busy key then
# ships its sessions, not its rows), and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tidemark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local-mode
    session without one gets a fresh temporary folder, which is then also registered as its
    checkpoint folder.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local_dir = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root, unique to this run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
