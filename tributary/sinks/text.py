"""Ordered text output: lines whose part files, in name order, are in order.

Rows are range-partitioned on the order columns and sorted within each
partition, so task i writes the i-th slice of the order and its part file
(``part-0000i-...``) sorts before task i+1's.  Concatenating the part files
in name order gives the lines in order, each followed by LF, with no
single-task global sort.

``replace_ordered_text`` keeps every run in a folder of its own and lists the
finished ones in a log.  The last one listed is the current text, so a new run
takes the place of the earlier one for all who ask ``current_text``, while
nothing is deleted and a run that fails changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.tables import read_if_present

# Finished runs of a replaceable output: their order and the folders they wrote.
RUNS_DDL = "number bigint, run string"


def write_ordered_text(
    df: DataFrame,
    order: list,
    line: str,
    path: str,
    by_folder: str | None = None,
    partitions: int | None = None,
    in_order: bool = False,
) -> None:
    """Write column ``line`` as text into the new folder ``path``.

    The folder must not exist yet; ``replace_ordered_text`` writes over
    earlier output.  With ``by_folder``, one sub-folder per value of
    that column is written (``<path>/<col>=<value>/``), each holding its own
    lines in order; the order columns must then start with ``by_folder``.

    ``in_order`` says that partition i of ``df`` already holds the i-th
    slice of the order (as ``operators.chunks.ordinal_in_chunks`` reports);
    the rows are then only sorted within their partitions, with no shuffle.
    """
    if in_order:
        ranged = df
    elif partitions:
        ranged = df.repartitionByRange(partitions, *order)
    else:
        ranged = df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    cols = ([by_folder] if by_folder else []) + [line]
    writer = ranged.select(*cols).write.mode("errorifexists")
    if by_folder:
        writer = writer.partitionBy(by_folder)
    writer.text(path)


def _latest_run(spark: SparkSession, path: str):
    log = read_if_present(spark, f"{path}/runs", RUNS_DDL)
    # Two runs that end at once can have one number; all readers then take the same one.
    return None if log is None else log.orderBy(F.desc("number"), F.desc("run")).first()


def replace_ordered_text(df: DataFrame, order: list, line: str, path: str, **layout) -> str:
    """Write ``df`` as ordered text that replaces the text kept at ``path``.

    Takes the arguments of ``write_ordered_text``.  The lines go to a new folder
    ``<path>/text/<run>``, which is returned and becomes the current one once it is
    complete.  Folders of earlier runs stay, for readers that still use them;
    remove them when none does.  Other files at ``path`` are left alone.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    write_ordered_text(df, order, line, f"{path}/text/{run}", **layout)
    last = _latest_run(spark, path)
    number = 1 if last is None else last["number"] + 1
    spark.createDataFrame([(number, run)], RUNS_DDL).coalesce(1).write.mode("append").parquet(f"{path}/runs")
    return f"{path}/text/{run}"


def current_text(spark: SparkSession, path: str) -> str | None:
    """The folder with the current text of the replaceable output at ``path``; None before the first run."""
    last = _latest_run(spark, path)
    return None if last is None else f"{path}/text/{last['run']}"


def read_ordered_text(path: str) -> str:
    """The text of a folder written by ``write_ordered_text`` (part files
    concatenated in name order).  For checking small outputs."""
    import glob
    import os

    parts = sorted(p for p in glob.glob(os.path.join(path, "part-*")))
    out = []
    for p in parts:
        with open(p, "rb") as fh:
            out.append(fh.read())
    return b"".join(out).decode("utf-8")
