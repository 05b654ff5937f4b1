"""Many small landed files of any layout rewritten as few uniform CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.people import decoded_records
from tributary.plans.people import OUTCOME, landed_files
from tributary.session import work_dir

HEADER = "name,age"


def csv_line(name: Column, age: Column) -> Column:
    """A CSV record with the name in quotes, each quote inside it doubled, and a plain age."""
    return F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('",'), age.cast("string"))


def write_csv_files(lines: DataFrame, path: str, file_bytes: int) -> None:
    """Write ``lines (folder, line)`` as CSV files of about ``file_bytes``, each with its header.

    Files are at ``<path>/folder=<folder>/file=<number>/``.  A folder's lines are
    dealt evenly over as many files as its size asks for, so a large folder is
    written by many tasks.
    """
    sizes = lines.groupBy("folder").agg(F.ceil(F.sum(F.octet_length("line") + 1) / file_bytes).alias("files"))
    dealt = lines.join(sizes, "folder").withColumn("file", F.pmod(F.xxhash64("key"), F.col("files")))
    numbers = sizes.select("folder", F.explode(F.sequence(F.lit(0).cast("long"), F.col("files") - 1)).alias("file"))
    headers = numbers.select("folder", "file", F.lit(0).alias("place"), F.lit(HEADER).alias("line"))
    rows = headers.unionByName(dealt.select("folder", "file", F.lit(1).alias("place"), "line"))
    ordered = rows.repartition("folder", "file").sortWithinPartitions("folder", "file", "place")
    # A number whose lines all fell into other files has a header alone, which is a file without records.
    ordered.select("folder", "file", "line").write.mode("errorifexists").partitionBy("folder", "file").text(path)


def people_csv_rewrite(spark: SparkSession, tables_dir: str, output_path: str | None = None, file_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite every landed file's decoded records as ``name,age`` CSV files per folder.

    The files in ``<output_path>/csv`` have the declared header, so the fast
    declared-header mode reads them.  Records that can't be decoded are in the
    table ``<output_path>/records``, under ``outcome=quarantine``, with their error
    and fields.  Returns ``file_id, record_no, folder, line`` of the written records.
    """
    out = output_path or work_dir(spark, "people_csv_rewrite")
    records = decoded_records(landed_files(spark, tables_dir), keep=("file_id", "folder"))
    bad = F.col("decode_error").isNotNull()
    records.select(
        "file_id", "record_no", "folder", csv_line(F.col("name"), F.col("age")).alias("line"), F.col("decode_error").alias("error"),
        F.when(bad, F.col("fields")).alias("fields"), F.when(bad, "quarantine").otherwise("valid").alias(OUTCOME),
    ).write.mode("errorifexists").partitionBy(OUTCOME).parquet(f"{out}/records")
    schema = f"file_id long, record_no long, folder string, line string, {OUTCOME} string"
    lines = spark.read.schema(schema).parquet(f"{out}/records").where(F.col(OUTCOME) == "valid").drop(OUTCOME)
    write_csv_files(lines.select("folder", "line", F.struct("file_id", "record_no").alias("key")), f"{out}/csv", file_bytes)
    return lines
