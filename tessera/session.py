"""Spark session defaults and the shared working folder.

Jobs that must cut lineage, keep streaming state or stage output write under the
folder the cluster names in ``spark.checkpoint.dir``: a shared file system every
executor (and a restarted driver) can reach.  Only a local session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Defaults chosen for large inputs.  All are session (SQL) settings, applied only to
# a session this module creates and only where neither the cluster's configuration
# nor the caller set the key.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Batch shuffles start wide and adaptive execution merges them to ~256 MB
    # partitions, so one setting serves small and very large inputs.  Streaming state
    # keeps spark.sql.shuffle.partitions (fixed at a query's first run), so that
    # setting is left to the cluster.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (admitted links, running totals) can grow with the data.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """The active session, unchanged, or a new one with the scale defaults.

    A session that already exists belongs to its owner and is returned as it is.  A
    new session gets ``conf`` and then each default whose key neither the cluster's
    configuration nor ``conf`` set."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    explicit = spark.sparkContext.getConf()
    for key, value in SCALE_DEFAULTS.items():
        if not explicit.contains(key) and key not in (conf or {}):
            spark.conf.set(key, value)
    return spark


_PRIVATE_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under the cluster's checkpoint directory, joined with ``parts``.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  A local
    session without one gets a private folder; a cluster session without one is an
    error, because a machine-local folder is not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        key = id(spark.sparkContext)
        if key not in _PRIVATE_DIRS:
            _PRIVATE_DIRS[key] = tempfile.mkdtemp(prefix="tessera-")
            spark.sparkContext.setCheckpointDir(_PRIVATE_DIRS[key])
        base = _PRIVATE_DIRS[key]
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "tessera", *parts)


def stable_key(*values: str) -> str:
    """Short digest naming a job's state folder after its inputs."""
    digest = hashlib.sha1("\x00".join(values).encode("utf-8")).hexdigest()
    return digest[:16]
