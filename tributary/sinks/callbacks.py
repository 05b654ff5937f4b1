"""Hand every row to a caller's callback, on the executors, in Arrow batches.

Spark may run a task more than once (a lost executor, a speculative copy,
a replayed micro-batch), so a callback can see the same rows again.  The
callback is therefore told where the rows come from - the micro-batch id,
the partition and the batch number within it - and an idempotent callback
keys its effects by that position or by the rows' own keys.
``ParquetRecorder`` is such a callback: it writes the rows of each task to a
file named by their position, replaced atomically on a repeat, so the recorded
rows equal the input exactly once.
"""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame


def deliver(df: DataFrame, callback, epoch: int = 0) -> None:
    """Call ``callback(batch, position)`` for every Arrow record batch of ``df``.

    ``position`` is ``(epoch, partition_id, batch_no)``.  A callback with a
    method ``task(epoch, partition_id)`` gives each task a callback of its own
    in a context, to open and finish what the task's batches share.  Runs as one
    Spark job over all partitions; nothing passes through the driver.
    """

    def run(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        with callback.task(epoch, part) if hasattr(callback, "task") else nullcontext(callback) as call:
            for i, batch in enumerate(batches):
                if batch.num_rows:
                    call(batch, (epoch, part, i))
        return iter(())

    df.mapInArrow(run, df.schema).write.format("noop").mode("overwrite").save()


def _filesystem(path: str):
    """A pyarrow file system and root for a local path or a URI."""
    import pyarrow.fs as pafs
    from urllib.parse import urlparse

    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), os.path.abspath(parsed.path if parsed.scheme else path)
    return pafs.FileSystem.from_uri(path)


class ParquetRecorder:
    """An idempotent callback target: one Parquet file per task with rows.

    ``path`` must be reachable from every executor (a shared file system or
    an object store URI that pyarrow understands).  A file appears whole when its
    task ends, and a repeated delivery from the same task replaces it.  Rows can
    also come again dealt over other tasks, as when a stream's batch is replayed;
    with ``keys``, the target therefore has one entry for each key.
    """

    def __init__(self, path: str, keys: list[str] | None = None):
        self.path = path
        self.keys = keys

    @contextmanager
    def task(self, epoch: int, part: int):
        """A callback that writes one task's batches to one file."""
        import pyarrow.parquet as pq

        fs, root = _filesystem(self.path)
        name = f"delivery-{epoch:010d}-{part:06d}.parquet"
        tmp = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
        writer = None

        def write(batch, position) -> None:
            nonlocal writer
            if writer is None:
                fs.create_dir(root, recursive=True)
                writer = pq.ParquetWriter(tmp, batch.schema, filesystem=fs)
            writer.write_batch(batch)

        try:
            yield write
        finally:
            if writer is not None:
                writer.close()
        if writer is not None:
            fs.move(tmp, f"{root}/{name}")

    def read(self, spark):
        """Everything recorded so far, as a DataFrame."""
        recorded = spark.read.parquet(self.path)
        return recorded.dropDuplicates(self.keys) if self.keys else recorded
