"""Session defaults and the shared work folder.

Jobs that must write intermediate or final tables (loads, archives, stream sinks and
checkpoints) write below one shared folder: the cluster's ``spark.checkpoint.dir``.
Only when that setting is absent *and* Spark runs in local mode do we create a private
folder, as a test run would; on a cluster an unset checkpoint dir is an error, because a
machine-local folder would vanish with the executor that wrote it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def large_scale_conf(executors: int = 1000, cores_per_executor: int = 4) -> dict[str, str]:
    """Settings for tens of terabytes on a large cluster, to pass as ``extra``.

    Many shuffle partitions that AQE coalesces to about 256 MB each, 512 MB input splits,
    skew splitting above 1 GB, and a broadcast threshold that stays well inside executor
    memory.
    """
    slots = executors * cores_per_executor
    return {
        "spark.sql.shuffle.partitions": str(max(2000, 2 * slots)),
        "spark.sql.files.maxPartitionBytes": str(512 << 20),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1 << 30),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str | None = None, app_name: str = "tidewater",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    root = tempfile.mkdtemp(prefix="tidewater-ckpt-")
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the shared folder; ``fresh`` adds a unique component for this run."""
    base = checkpoint_root(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "tidewater", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path
