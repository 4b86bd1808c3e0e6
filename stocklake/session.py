"""Session helpers: building a local session and finding shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stocklake") -> SparkSession:
    """A session configured the way the jobs expect.

    Adaptive execution re-plans joins and partition counts at run time and
    splits skewed joins, the session clock is UTC, small files split over all
    cores, and the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Landing files are often small; a low per-file open cost lets one small file split
        # over all cores instead of a couple of tasks.  Large files still split at 128 MB.
        .config("spark.sql.files.openCostInBytes", str(1 << 20))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # HTML pages go to Python in Arrow batches; 1,000 pages keeps a batch small even
        # when pages are large.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at storage shared by all executors")
    path = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(path)
    spark.conf.set(CHECKPOINT_KEY, path)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/stocklake/{label}-{uuid.uuid4().hex[:12]}"
