"""The people table through time: every row with the period its file was in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.people import people_outcomes, valid_people
from tributary.plans.people import landed_files
from tributary.plans.watch import DELETION, with_next_event
from tributary.sources.tables import read_table


def file_periods(landed: DataFrame, events: DataFrame) -> DataFrame:
    """``file_id, valid_from, valid_to``: from each file's landing until it was replaced or deleted.

    ``valid_to`` is null for files still in place, and equals ``valid_from`` for a
    file replaced or deleted at the moment it landed.
    """
    periods = with_next_event(landed.select("file_id", "folder", "file_name", "landed_at"), events, DELETION)
    return periods.select("file_id", F.col("landed_at").alias("valid_from"), F.col("next.at").alias("valid_to"))


def people_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid person row with ``valid_from`` and ``valid_to``.

    The rows with ``valid_from <= t`` and ``valid_to`` null or later than ``t`` are
    the people table as it was at time ``t``.
    """
    landed = read_table(spark, tables_dir, "landed_files")
    periods = file_periods(landed, read_table(spark, tables_dir, "folder_changes"))
    people = valid_people(people_outcomes(landed_files(spark, tables_dir)))
    columns = ["file_id", "record_no", "folder", "file_name", "first_name", "last_name", "age", "valid_from", "valid_to"]
    return people.join(periods, "file_id").select(*columns)
