"""Landed files rewritten as uniform CSV files, read back."""

import os

import pytest
from pyspark.sql import functions as F

from tributary.operators.people import decoded_records
from tributary.plans.people import landed_files, rejected_files
from tributary.plans.rewrite import people_csv_rewrite, write_csv_files


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_rewritten_files_hold_the_same_people(spark, data_dir, scratch, tables):
    tables = os.path.join(data_dir, tables)
    lines = people_csv_rewrite(spark, tables, f"{scratch}/out", file_bytes=20_000)
    assert lines.columns == ["file_id", "record_no", "folder", "line"]
    files = spark.read.format("binaryFile").load(f"{scratch}/out/csv").withColumn("file_id", F.monotonically_increasing_id())
    assert rejected_files(files).isEmpty()
    before = decoded_records(landed_files(spark, tables), ("file_id", "folder"))
    after = decoded_records(files, ("file_id", "folder"))
    assert after.where("decode_error is not null").isEmpty()
    columns = ["folder", "name", "age"]
    good = before.where("decode_error is null").select(columns)
    assert good.exceptAll(after.select(columns)).isEmpty() and after.count() == good.count() == lines.count()
    assert spark.read.parquet(f"{scratch}/out/records").where("outcome = 'quarantine'").count() == before.count() - good.count()
    sizes = files.groupBy("folder").agg(F.count("*").alias("n"), F.sum("length").alias("bytes"))
    assert sizes.where("n > bytes / 20000 + 1").isEmpty() and files.where("length > 200000").isEmpty()


def test_lines_quote_names_only(spark, scratch):
    rows = [("/a b", '"Li ""Q"" Wu",-7', 1), ("/a b", '"two\nlines",0', 2)]
    write_csv_files(spark.createDataFrame(rows, "folder string, line string, key int"), f"{scratch}/csv", 1000)
    (content,) = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch}/csv").collect()]
    assert content.startswith(b"name,age\n") and sorted(content[9:].split(b"\n")) == sorted(b"\n".join(r[1].encode() for r in rows).split(b"\n") + [b""])
