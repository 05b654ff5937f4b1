"""Running totals per folder, kept outside the stream that counts the files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators.people import file_outcomes
from tributary.sources.tables import read_if_present
from tributary.streaming.people import _trigger

COUNTS = ("n_files", "n_people", "n_invalid")
TOTALS_DDL = "folder string, n_files bigint, n_people bigint, n_invalid bigint, last_landed_at timestamp"
_BATCHES_DDL = "batch bigint, run string"


def _summed(counts: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in COUNTS]
    return counts.groupBy("folder").agg(*sums, F.max("last_landed_at").alias("last_landed_at"))


def start_folder_totals(landed_stream: DataFrame, add, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Call ``add(counts, batch)`` with each micro-batch's counts per folder.

    ``counts`` has the columns of ``TOTALS_DDL``.  After a failure the same counts
    come again with the same ``batch`` number, so a target that remembers the
    number adds them once, as ``FolderTotals`` does.
    """
    files = file_outcomes(landed_stream, ("folder", "landed_at")).select(
        "folder",
        F.lit(1).cast("long").alias("n_files"),
        (F.col("n_records") - F.col("n_bad")).alias("n_people"),
        F.col("n_bad").alias("n_invalid"),
        F.col("landed_at").alias("last_landed_at"),
    )
    writer = files.writeStream.foreachBatch(lambda df, batch: add(_summed(df), batch))
    return _trigger(writer.option("checkpointLocation", checkpoint_path), trigger).start()


class FolderTotals:
    """Totals at ``path`` to which one stream's batches are added, each once.

    Every batch writes the new totals beside the old ones and then lists them with
    its number, in one small file.  A batch that fails before that changes nothing,
    and one already listed is not added again.  Use a new path for a stream with a
    new checkpoint, since its numbers start anew.
    """

    def __init__(self, path: str):
        self.path = path

    def _latest(self, spark: SparkSession):
        batches = read_if_present(spark, f"{self.path}/batches", _BATCHES_DDL)
        return None if batches is None else batches.orderBy(F.desc("batch"), "run").first()

    def add(self, counts: DataFrame, batch: int) -> None:
        spark = counts.sparkSession
        latest = self._latest(spark)
        if latest is not None and latest["batch"] >= batch:
            return
        run = uuid.uuid4().hex
        _summed(self.read(spark).unionByName(counts)).write.parquet(f"{self.path}/totals/{run}")
        spark.createDataFrame([(batch, run)], _BATCHES_DDL).coalesce(1).write.mode("append").parquet(f"{self.path}/batches")

    def read(self, spark: SparkSession) -> DataFrame:
        """The totals over all batches added so far."""
        latest = self._latest(spark)
        if latest is None:
            return spark.createDataFrame([], TOTALS_DDL)
        return spark.read.schema(TOTALS_DDL).parquet(f"{self.path}/totals/{latest['run']}")
