"""People from CSV files that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.people import decode_fields, split_people
from tributary.plans.people import OUTCOME
from tributary.session import UNSORTED_WRITES, preferred_settings, work_dir
from tributary.sources.large import large_csv_data_records


def large_csv_people(spark: SparkSession, path: str, keep: tuple = (), output_path: str | None = None) -> DataFrame:
    """The people in the CSV files at ``path``, which can have any size.

    Each file is read by its own header, and its records are checked and split
    as in the quarantine ETL.  One table is written at ``output_path``: people
    under ``outcome=valid``, and the other records under ``outcome=quarantine``
    with their ``error`` and ``fields``.  Returns ``keep..., path, record_no,
    first_name, last_name, age``; ``keep`` is as in ``large_csv_records``.
    """
    out = output_path or work_dir(spark, "large_csv_people")
    people = split_people(decode_fields(large_csv_data_records(spark, path, keep)))
    bad = F.col("error").isNotNull()
    columns = [*keep, "path", "record_no", "first_name", "last_name", "age"]
    rows = people.select(
        *columns, "error", F.when(bad, F.col("fields")).alias("fields"), F.when(bad, "quarantine").otherwise("valid").alias(OUTCOME)
    )
    with preferred_settings(spark, UNSORTED_WRITES):
        rows.write.mode("errorifexists").partitionBy(OUTCOME).parquet(out)
    kept = "".join(f"`{c}` string, " for c in keep)
    schema = f"{kept}path string, record_no bigint, first_name string, last_name string, age int, {OUTCOME} string"
    return spark.read.schema(schema).parquet(out).where(F.col(OUTCOME) == "valid").drop(OUTCOME)
