"""Session helpers: building a session and finding durable scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tindahan") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "100")
        .config("spark.ui.retainedJobs", "200")
        .config("spark.ui.retainedStages", "200")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local session
    without the setting gets a fresh folder of its own, which is then
    registered as the session's checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative or streaming jobs")
        configured = tempfile.mkdtemp(prefix="tindahan-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tindahan-{name}-{uuid.uuid4().hex[:12]}"


class RoundStore:
    """Keeps the state of an iterative job as tables written under one folder.

    Each kept DataFrame is written and read back, which cuts its lineage and
    starts the next round from a fresh plan (a plan carried over from round
    to round keeps growing, which a reliable checkpoint does not prevent).
    The folder lives under the session's checkpoint root, so it is shared
    storage on a cluster and survives the loss of an executor.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self.count = 0

    def keep(self, df, label: str):
        self.count += 1
        path = f"{self.root}/{self.count:05d}-{label}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)
