"""What corrected files change: quarantined records that now pass, and people rows.

A landed file counts as fixed by its latest fix (``fixed_at``, then the larger
``fix_id``).  Files are cut where they are read.  Only quarantined records and the
rows of fixed files are joined, never the landed contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.people import people_outcomes
from tributary.plans.people import (
    OUTCOME,
    OUTCOME_DDL,
    landed_files,
    outcome_rows,
    write_outcomes,
)
from tributary.session import UNSORTED_WRITES, preferred_settings, work_dir
from tributary.sources.tables import read_table, spread_scan

NAMES = ("first_name", "last_name", "age")


def latest_fixes(fixes: DataFrame) -> DataFrame:
    """``file_id, fix_id`` of each file's latest fix."""
    latest = fixes.groupBy("file_id").agg(F.max(F.struct("fixed_at", "fix_id")).alias("_last"))
    return latest.select("file_id", F.col("_last.fix_id").alias("fix_id"))


def fixed_outcomes(fixes: DataFrame, latest: DataFrame) -> DataFrame:
    """Every data record of the latest fixes, decoded as a landed file's would be."""
    return people_outcomes(fixes.join(latest, ["file_id", "fix_id"], "left_semi"), keep=("file_id", "fix_id"))


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records of fixed files, decoded again from the fix.

    ``file_id, record_no, old_error, fix_id, new_error, first_name, last_name,
    age``: ``new_error`` is null where the record now passes and 'missing_record'
    where the fix has no such record; the names and age are those of records
    that pass.
    """
    fixes = spread_scan(read_table(spark, tables_dir, "file_fixes"))
    latest = latest_fixes(fixes)
    bad = people_outcomes(landed_files(spark, tables_dir)).where(F.col("error").isNotNull())
    bad = bad.select("file_id", "record_no", F.col("error").alias("old_error")).join(latest, "file_id")
    found = fixed_outcomes(fixes, latest).select("file_id", "record_no", "error", *NAMES, F.lit(True).alias("_found"))
    new_error = F.when(F.col("_found").isNull(), F.lit("missing_record")).otherwise(F.col("error"))
    return (
        bad.join(found, ["file_id", "record_no"], "left")
        .withColumn("new_error", new_error)
        .select(
            "file_id",
            "record_no",
            "old_error",
            "fix_id",
            "new_error",
            *(F.when(F.col("new_error").isNull(), F.col(c)).alias(c) for c in NAMES),
        )
    )


def people_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Row changes that turn the people ``old`` into ``new``.

    Both have ``file_id, record_no, first_name, last_name, age``.  ``change`` is
    'insert', 'update' or 'delete'; deleted rows carry no values.
    """
    before = old.select("file_id", "record_no", F.struct(*NAMES).alias("_old"))
    after = new.select("file_id", "record_no", F.struct(*NAMES).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), F.lit("insert")).when(F.col("_new").isNull(), F.lit("delete")).otherwise(F.lit("update"))
    )
    both = before.join(after, ["file_id", "record_no"], "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    return both.select("file_id", "record_no", change.alias("change"), *(F.col(f"_new.{c}").alias(c) for c in NAMES))


def apply_file_fixes(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Bring the people and quarantine tables up to date with fixed files.

    The tables are written anew under ``output_path`` (a new folder), with every
    row of a fixed file taken from its latest fix; see ``read_people`` and
    ``read_quarantine``.  Returns the changes to the people table: ``file_id,
    record_no, change, first_name, last_name, age``.
    """
    fixes = spread_scan(read_table(spark, tables_dir, "file_fixes"))
    latest = latest_fixes(fixes)
    before, after = work_dir(spark, "people-before-fixes"), output_path or work_dir(spark, "people-after-fixes")
    write_outcomes(people_outcomes(landed_files(spark, tables_dir)), before)
    old = spark.read.schema(OUTCOME_DDL).parquet(before)

    places = read_table(spark, tables_dir, "landed_files", ["file_id", "folder", "file_name"])
    mended = outcome_rows(fixed_outcomes(fixes, latest).join(places, "file_id"))
    kept = old.join(latest, "file_id", "left_anti").select(*mended.columns)
    with preferred_settings(spark, UNSORTED_WRITES):
        kept.unionByName(mended).write.mode("errorifexists").partitionBy(OUTCOME).parquet(after)

    valid = F.col(OUTCOME) == "valid"
    new = spark.read.schema(OUTCOME_DDL).parquet(after)
    return people_changes(*(rows.where(valid).join(latest, "file_id", "left_semi") for rows in (old, new)))
