"""One row per distinct person over landed files and the person feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.people import people_outcomes, split_raw_people
from tributary.plans.people import landed_files
from tributary.sources.tables import read_table

PERSON = ("first_name", "last_name", "age")


def person_registry(file_people: DataFrame, feed_people: DataFrame) -> DataFrame:
    """Distinct persons of both sides, with how often each side carries them.

    ``file_people`` has a row per record (``first_name, last_name, age, file_id,
    landed_at``), ``feed_people`` has ``person_id``, whose repeats count once.
    Names are compared exactly.  Rows are counted per file and per feed id
    first, so a very frequent person is combined before the last shuffle.
    """
    files = file_people.groupBy(*PERSON, "file_id").agg(F.count("*").alias("records"), F.min("landed_at").alias("landed_at"))
    files = files.select(*PERSON, "records", F.lit(1).alias("files"), F.lit(0).alias("feed"), "landed_at")
    feed = feed_people.select(*PERSON, "person_id").distinct()
    feed = feed.select(
        *PERSON, F.lit(0).cast("long").alias("records"), F.lit(0).alias("files"), F.lit(1).alias("feed"), F.lit(None).cast("timestamp").alias("landed_at")
    )
    return files.unionByName(feed).groupBy(*PERSON).agg(
        F.sum("records").alias("n_file_records"),
        F.sum("files").alias("n_files"),
        F.sum("feed").alias("n_feed"),
        F.min("landed_at").alias("first_landed_at"),
    )


def people_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid people of the landed files and of the feed, each once:
    ``first_name, last_name, age, n_file_records, n_files, n_feed, first_landed_at``."""
    filed = people_outcomes(landed_files(spark, tables_dir)).where(F.col("error").isNull())
    fed = split_raw_people(read_table(spark, tables_dir, "raw_people", ["person_id", "name", "age"])).where(F.col("error").isNull())
    return person_registry(filed, fed)
