"""Session settings, the shared checkpoint folder and work folders under it.

Jobs that cut lineage (``DataFrame.checkpoint``), keep streaming state or
write intermediate tables need a folder every executor can reach.  That is
the folder the cluster names in ``spark.checkpoint.dir``; this module reads
it from the session and never falls back to a machine-local folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings this library is tuned for; build_session applies them and jobs
# run correctly without them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state on local disk rather than on the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tributary", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (and any extra ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


# For writing rows by a column of few values: a task keeps one file open for each
# value, where Spark would first sort all rows of the task.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# For reading very many small files: some hundred to a task, where Spark takes about
# thirty, and listings in few tasks, where Spark uses up to 10,000.
SMALL_FILES = {
    "spark.sql.files.openCostInBytes": str(256 << 10),
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# Streams read these from the session while they run.
RECOMMENDED_CONF |= UNSORTED_WRITES | SMALL_FILES


@contextmanager
def preferred_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Apply ``settings`` to the queries that start inside, except those that the session sets itself."""
    unset = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the folder already set on the SparkContext, else the
    ``spark.checkpoint.dir`` setting.  Raises when neither is set: a
    machine-local default would break as soon as executors are lost.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or object storage)"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "tributary", f"{purpose}-{uuid.uuid4().hex}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used where a plan assigns partition-dependent values (chunk numbers,
    row ids) that later steps must see exactly once, even after an executor
    is lost and tasks are recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Largest side, in bytes, that a job will broadcast after measuring it.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Largest row count a job will broadcast after counting it.
BROADCAST_LIMIT_ROWS = 2_000_000
