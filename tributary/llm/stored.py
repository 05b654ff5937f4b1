"""Intermediate tables in the shared folder, to compute costly steps once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tributary.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Unlike ``checkpoint()``, which runs the plan twice, this computes ``df``
    once; the written files survive the loss of any executor.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
