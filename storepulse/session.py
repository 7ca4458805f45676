"""Session conventions shared by every query and job.

All time arithmetic runs with the session time zone pinned to UTC; local
calendars are applied explicitly through a ``tz`` parameter.  Intermediate
tables, stream checkpoints and sink folders live under the cluster's shared
``spark.checkpoint.dir``; only a local-mode session without that setting gets
a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_SCRATCH: dict[int, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and keep adaptive execution on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_streaming(spark: SparkSession) -> SparkSession:
    """Streaming defaults: state kept in RocksDB (on local disk, spilling
    instead of filling the heap) unless the session chose a provider."""
    prepare(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors: ``spark.checkpoint.dir`` of the session.

    A folder chosen with ``SparkContext.setCheckpointDir`` counts as well.  A
    local-mode session with neither gets one scratch folder per SparkContext,
    which is also registered as its checkpoint folder.  A
    cluster session without it is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    chosen = sc.getCheckpointDir()
    if chosen:
        return chosen.rstrip("/")
    key = id(sc)
    if key not in _LOCAL_SCRATCH:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        folder = tempfile.mkdtemp(prefix="storepulse-")
        sc.setCheckpointDir(folder + "/rdd-checkpoints")
        _LOCAL_SCRATCH[key] = folder
    return _LOCAL_SCRATCH[key]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/storepulse/{name}-{uuid.uuid4().hex[:12]}"
