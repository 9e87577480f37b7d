"""Session helpers: tuning defaults and the shared work folder.

Jobs that persist intermediate results (lake zones, catalog tables,
streaming checkpoints) write below one shared root.  On a cluster that root
must be a shared file system, so it is taken from the session: the
``spark.pitchlake.workDir`` setting if present, else the folder named by
``spark.checkpoint.dir``.  Only a local-mode session without either setting
gets a fresh temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.pitchlake.workDir"

# Settings that suit the jobs of this package at any scale; AQE coalesces
# shuffle partitions at run time and splits skewed ones.
TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pitchlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with this package's defaults; an existing session is reused."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(TUNING)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")  # local-cluster has executors of its own


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a temporary one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="pitchlake-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession) -> str:
    """Shared root for lake zones, tables and streaming checkpoints."""
    root = spark.conf.get(WORK_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        root = base.rstrip("/") + "/pitchlake-work"
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="pitchlake-work-")
    else:
        raise RuntimeError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
