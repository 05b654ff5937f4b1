"""Named Parquet tables in a folder, read with only the columns a job needs."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The session setting that spread_scan reads.
SCAN_TASKS = "tributary.scan.tasks"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: list[str] | tuple | None = None
) -> DataFrame:
    """Read one table; selecting ``columns`` here prunes the Parquet scan."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None where that folder doesn't exist.

    Any other failure (permissions, an unreachable store) is raised, so it is
    never taken for a first run.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def spread_scan(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan over ``tributary.scan.tasks`` tasks, where the session sets it.

    A table stored as a few long row groups is scanned by as few tasks, and
    CPU-heavy work on its rows (cutting CSV, exact products) then runs on as few
    cores.  Set the number for such tables; it costs a shuffle of the scanned
    rows.  Unset, every scan stays as it is.
    """
    tasks = df.sparkSession.conf.get(SCAN_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df
