"""Session settings and shared storage locations.

All clocks are UTC, ANSI casts raise on bad values, and adaptive execution is on
so that joins against small sides become broadcasts only when their measured
size is below ``spark.sql.autoBroadcastJoinThreshold`` and stay sort-merge or
shuffled-hash joins otherwise.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Weather rows repeat so much that a Parquet file unpacks to 40 times its size, and a task
# sorts its whole share of it in memory.
SCAN_SHARE = 16 * 2**20
# The same holds for its share of a shuffle. Adaptive execution puts small shares together again,
# up to the size of a scan's.
SHUFFLE_SHARES = 64


def build_session(master: str = "local[*]", app_name: str = "terrapipe", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_session_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on (zone, ANSI, AQE, small tasks)."""
    for key in (
        "spark.sql.session.timeZone",
        "spark.sql.ansi.enabled",
        "spark.sql.adaptive.enabled",
        "spark.sql.sources.partitionOverwriteMode",
    ):
        spark.conf.set(key, SESSION_DEFAULTS[key])
    for share in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        # Smaller shares than this stay as they were set.
        if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(share)) > SCAN_SHARE:
            spark.conf.set(share, str(SCAN_SHARE))
    shares = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    # Larger numbers stay too.
    asked = (spark.conf.get(key, None) for key in (shares, "spark.sql.shuffle.partitions"))
    spark.conf.set(shares, str(max(SHUFFLE_SHARES, *(int(n or 0) for n in asked))))


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    On a cluster the setting must name a shared file system; without it the job
    stops here.  A single-machine session without the setting gets a new
    temporary folder, which later calls in that session use too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if spark.sparkContext.getCheckpointDir() is None:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="terrapipe-ckpt-"))
    return spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0]


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for the tables and stream checkpoints of one run.

    It lives under the shared checkpoint folder, so every executor sees it.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/terrapipe/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for use with Python file APIs."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
