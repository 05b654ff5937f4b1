"""CSV files cut into ranges of many sizes, against a reader that walks each file."""

import os
import random

import pytest
from brute import parse_csv
from pyspark.sql import functions as F

from tributary.plans.large import large_csv_people
from tributary.sources import large
from tributary.sources.large import large_csv_records

SIZE = "spark.sql.files.maxPartitionBytes"
# Pieces of which the tests make up CSV texts, well formed and not.
PIECES = ['"', '""', ",", "\n", "\r\n", "\r", "a", "Ann Lee", '"b\nc"', '"d ""e"" f",7\n', "é", "\n\n"]


@pytest.fixture()
def range_bytes(spark):
    before = spark.conf.get(SIZE)
    yield lambda n: spark.conf.set(SIZE, n)
    spark.conf.set(SIZE, before)


def _write(folder, files):
    os.makedirs(folder)
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content)


def _expected(files):
    texts = {name: content.decode("utf-8", "replace") for name, content in files.items()}
    return {(name, i, tuple(fields)) for name, text in texts.items() for i, fields in enumerate(parse_csv(text))}


def test_records_do_not_depend_on_the_ranges(spark, scratch, range_bytes):
    chosen = random.Random(5)
    files = {f"f{i}.csv": "".join(chosen.choices(PIECES, k=chosen.randrange(60))).encode() for i in range(12)}
    files |= {
        "empty": b"", "mark": b"\xef\xbb\xbfname,age\nA B,1", "cr": b"a\nb\r", "open": b'a\n"b\n', "open2": b'a\n"b', "blank": b"\n\r\n\n",
        "latin": b"name\nJos\xe9 P,3\n", "long": b'name\n"' + b"x\n" * 60 + b'",1\nC D,2\n',
    }
    _write(f"{scratch}/in", files)
    want = _expected(files)
    for size in (24, 1 << 20):
        range_bytes(size)
        rows = large_csv_records(spark, f"{scratch}/in").withColumn("path", F.regexp_extract("path", "[^/]*$", 0)).collect()
        assert len(rows) == len(want) and {(r.path, r.record_no, tuple(r.fields)) for r in rows} == want, size


def test_people_of_one_file_read_by_many_tasks(spark, scratch, range_bytes):
    # Made-up people; every third age is wrong.
    lines = [f'"First{i} La""st\n{i}",{"x" if i % 3 == 0 else i}\n' for i in range(1, 2001)]
    _write(f"{scratch}/in/folder=%2Fa b", {"p.csv": ("name,age\n" + "".join(lines)).encode()})
    range_bytes(4096)
    got = large_csv_people(spark, f"{scratch}/in", ("folder",), f"{scratch}/out").drop("path").collect()
    assert {tuple(r) for r in got} == {("/a b", i, f"First{i}", f'La"st\n{i}', i) for i in range(1, 2001) if i % 3}
    bad = spark.read.parquet(f"{scratch}/out").where("outcome = 'quarantine'")
    assert {(r.record_no, r.error, r.fields[1]) for r in bad.collect()} == {(i, "bad_age", "x") for i in range(3, 2001, 3)}


def test_header_that_goes_on_in_other_ranges(spark, scratch, range_bytes):
    # Made-up people below a header of many lines, with and without blank lines before it.
    header = 'name,"' + "more\n" * 20 + '",age\n'
    files = {"a": header + "Ann Lee,,7\n", "b": "\n" * 90 + header + '"Bo\nb Ray",,8\n', "c": "age,name\n9,Cy Doe"}
    _write(f"{scratch}/in", {name: text.encode() for name, text in files.items()})
    range_bytes(24)
    got = large_csv_people(spark, f"{scratch}/in", output_path=f"{scratch}/out").drop("path").collect()
    assert sorted(map(tuple, got)) == [(1, "Ann", "Lee", 7), (1, "Bo\nb", "Ray", 8), (1, "Cy", "Doe", 9)]


def test_files_are_read_once(spark, scratch, range_bytes, monkeypatch):
    lines, seen = large._lines, spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    def counted(*args):
        found = lines(*args)
        return found.mapInArrow(count, found.schema)

    monkeypatch.setattr(large, "_lines", counted)
    _write(f"{scratch}/in", {"p.csv": b"name,age\n" + b'"Ann\nLee",7\nBo Ray,8\n' * 100})
    range_bytes(500)
    assert large_csv_people(spark, f"{scratch}/in", output_path=f"{scratch}/out").count() == 100
    assert seen.value == 301
