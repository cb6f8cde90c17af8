"""Session and shared-storage helpers.

Jobs that materialise intermediate or published tables write below the shared folder
the cluster names in ``spark.checkpoint.dir``. Only a local session with no such
setting gets a private temporary folder, so tests and laptops still work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "pitwall") -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at run time: a side that turns out small is
    broadcast, skewed shuffle partitions are split, and small ones are coalesced.
    Call-site capture for DataFrame error messages is turned off: it costs several
    milliseconds per DataFrame call, which adds up to seconds when a job's plan is
    assembled from hundreds of calls.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for materialised tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). A local-mode session without one gets a fresh temporary folder; a
    cluster session without one is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="pitwall-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared root, unique to this call."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
