"""Session construction and shared scratch folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


ROCKSDB_STATE = {
    # Keeps streaming state in RocksDB on local disk with changelog checkpoints, so a
    # large vocabulary of running totals does not have to fit in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "quarry", master: str | None = None,
                  conf: dict[str, str] | None = None, shuffle_partitions: int | None = None,
                  large_state: bool = False) -> SparkSession:
    """Return a session with adaptive execution on; ``conf`` overrides the defaults.

    ``shuffle_partitions`` is the number of partitions a shuffle starts with; adaptive
    execution then merges small ones towards 256 MB.  For very large inputs, start
    high (input bytes / 256 MB) so that no reducer receives more than it can hold:
    merging is automatic, splitting is only done for skewed joins.  ``large_state``
    selects the RocksDB state store for streaming queries.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(ROCKSDB_STATE if large_state else {}), **(conf or {})}
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder every executor can reach: the session's ``spark.checkpoint.dir``.

    On a cluster it must be set by whoever launches the job.  In local mode, where
    the driver's disk is the only disk, an unset folder is replaced by a fresh one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root, named after its purpose."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quarry-{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so local folders can be opened with plain Python."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri
