"""Spark session and shared work folders.

Jobs write intermediate and published tables under a work root on the
cluster's shared file system. The root is taken from the session: the
``ledgermig.work.dir`` setting if present, else a folder under the
checkpoint directory (``spark.checkpoint.dir``). Only a local-mode session
without either setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "ledgermig.work.dir"


def build_session(master: str = "local[*]", app: str = "ledgermig",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured for the migration: ANSI SQL, UTC, AQE with
    partition coalescing and skew-join splitting, and no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint directory; a local session without one gets its own."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgermig-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORK_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/ledgermig-work"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, for one run of job ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
