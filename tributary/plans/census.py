"""How many records and different people each folder holds from day to day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.plans.history import people_history

PERSON = ["folder", "first_name", "last_name", "age"]


def utc_day(at: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int"))


def daily_census(history: DataFrame) -> DataFrame:
    """``folder, day, n_added, n_removed, n_records, n_people`` for each day with a change.

    ``history`` has a ``valid_from`` and ``valid_to`` for each person row.  The last
    two columns describe the end of the day.  A person whose rows come and go is
    counted on the days on which at least one is in place.  Changes are summed by
    person and day first, so no task has more of a person or folder than its days.
    """
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    change = F.array(
        F.struct(utc_day(F.col("valid_from")).alias("day"), one.alias("added"), none.alias("removed")),
        F.struct(utc_day(F.col("valid_to")).alias("day"), none.alias("added"), one.alias("removed")),
    )
    changes = history.select(*PERSON, F.inline(change)).where("day IS NOT NULL")
    by_person = changes.groupBy(*PERSON, "day").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    net = F.col("added") - F.col("removed")
    rows = by_person.withColumn("after", F.sum(net).over(Window.partitionBy(*PERSON).orderBy("day")))
    came_or_went = (F.col("after") > 0).cast("long") - (F.col("after") - net > 0).cast("long")
    by_day = rows.groupBy("folder", "day").agg(
        F.sum("added").alias("n_added"), F.sum("removed").alias("n_removed"), F.sum(came_or_went).alias("people")
    )
    so_far = Window.partitionBy("folder").orderBy("day")
    return by_day.select(
        "folder", "day", "n_added", "n_removed",
        F.sum(F.col("n_added") - F.col("n_removed")).over(so_far).alias("n_records"),
        F.sum("people").over(so_far).alias("n_people"),
    )


def people_census_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily census of all landing folders, as files land, are replaced and are deleted."""
    return daily_census(people_history(spark, tables_dir))
