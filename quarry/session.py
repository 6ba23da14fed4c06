"""Session helpers: a local session for tests and tools, and the shared folders jobs use."""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "quarry",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UI off, UTC).

    On a cluster use the cluster's own session instead; this is for tests and tools.
    When no checkpoint folder is given a fresh temporary one is created, which is
    only acceptable on a single machine.
    """
    ckpt = checkpoint_dir or tempfile.mkdtemp(prefix="quarry-ckpt-")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config(CHECKPOINT_KEY, ckpt)
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(spark.conf.get(CHECKPOINT_KEY, ckpt))
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the session has a checkpoint folder and return it.

    The folder named by ``spark.checkpoint.dir`` is used when set. Only a local session
    without one gets a fresh temporary folder; on a cluster the setting must name a
    folder every executor can reach (HDFS, S3, a shared mount).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="quarry-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut lineage there and streaming jobs keep their progress there, so
    it must be reachable from every executor (HDFS, S3, a shared mount).
    """
    ensure_checkpoint_dir(spark)
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def conf_overrides(spark: SparkSession, settings: dict[str, str]):
    """Temporarily set session options, restoring the previous values afterwards."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield spark
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
