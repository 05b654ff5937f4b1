"""Strict decoding, name splitting, quarantine and the strict ETL."""

import os

import pytest
from brute import people_rows, split_full, strict_int
from helpers import bag, landed_frame
from pyspark.sql import functions as F

from tributary.functions.people import record_line, split_name, strict_int as strict_int_col
from tributary.operators.people import decode_records, people_outcomes, quarantined, split_raw_people, valid_people
from tributary.plans.people import read_people, read_quarantine, run_strict_etl, write_outcomes

AGES = ["+60", "-5", "007", "60", " 60", "60 ", "60.0", "", "2147483647", "2147483648", "-2147483648",
        "-2147483649", "٦٠", "６０", "unknown", "+", "-", "0", "60\n", None]

NAMES = ["A B C", "A B ", "A  B", " A B", "A", "A ", "", " ", "A\tB", "A B", "Mara Quill",
         "Иван Петров", "A B\n", "é x", None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_int(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(a,) for a in AGES], "s string")
        got = [r.v for r in df.select(strict_int_col(F.col("s")).alias("v")).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [strict_int(a) for a in AGES]
    assert got[:3] == [60, -5, 7]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_split_name(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(n,) for n in NAMES], "s string")
        got = [None if r.p is None else (r.p.first_name, r.p.last_name) for r in df.select(split_name(F.col("s")).alias("p")).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [split_full(n) for n in NAMES]
    assert got[:4] == [("A", "B"), ("A", "B"), ("A", ""), ("", "A")]
    assert got[4:10] == [None] * 6


def test_split_raw_people_errors(spark):
    df = spark.createDataFrame(
        [(1, "A B", 3), (2, None, 3), (3, "A B", None), (4, "A", 3), (5, None, None), (6, "A  B", -4)],
        "person_id bigint, name string, age int",
    )
    got = {r.person_id: (r.first_name, r.last_name, r.age, r.error) for r in split_raw_people(df).collect()}
    assert got[1] == ("A", "B", 3, None)
    assert got[2] == (None, None, 3, "missing_name")
    assert got[3] == (None, None, None, "missing_age")
    assert got[4] == (None, None, 3, "bad_name")
    assert got[5][3] == "missing_name"
    assert got[6] == ("A", "", -4, None)


def test_record_line(spark):
    df = spark.createDataFrame([("A,1", "B\nC", -7)], "f string, l string, a int")
    assert df.select(record_line(F.col("f"), F.col("l"), F.col("a"))).first()[0] == "GoodRecord(A,1,B\nC,-7)"


FILES = [
    b'name,age\n"Mara Quill",34\nOdo Brandt,+51\n',
    b"age,name,city\n007,Lena Voss,Ghent\n",
    b"name\nAlone Here\n",  # no age column
    b"Name,Age\nA B,1\n",  # keys are case-sensitive
    b"name,age\nA B,60.0\nC D, 60\nE F,2147483648\nSolo,5\n,6\n",
    b"name,age\n",  # header only
    b"",
]


def test_decode_and_outcomes(spark):
    landed = landed_frame(spark, FILES)
    dec = {(r.file_id, r.record_no): (r.name, r.age, r.error) for r in decode_records(landed).collect()}
    assert dec[(1000, 2)] == ("Odo Brandt", 51, None)
    assert dec[(1001, 1)] == ("Lena Voss", 7, None)
    assert dec[(1002, 1)] == ("Alone Here", None, "missing_age")
    assert dec[(1003, 1)] == (None, None, "missing_name")
    assert dec[(1004, 1)][2] == dec[(1004, 2)][2] == dec[(1004, 3)][2] == "bad_age"
    oc = people_outcomes(landed)
    errors = {(r.file_id, r.record_no): r.error for r in oc.collect()}
    assert errors[(1004, 4)] == "bad_name"
    assert errors[(1004, 5)] == "bad_name"
    valid = valid_people(oc).collect()
    bad = quarantined(oc).collect()
    assert len(valid) + len(bad) == oc.count() == 10
    assert bag(valid) == people_rows(landed.toPandas())


def test_quarantine_tables_written_in_one_job(spark, scratch):
    landed = landed_frame(spark, FILES)
    out = os.path.join(scratch, "people")
    write_outcomes(people_outcomes(landed), out)
    people = read_people(spark, out).collect()
    quarantine = read_quarantine(spark, out).collect()
    assert len(people) == 3
    assert {r.error for r in quarantine} == {"missing_age", "missing_name", "bad_age", "bad_name"}
    assert all(r.fields is not None for r in quarantine)


def test_strict_etl_passes_clean_folder(spark, scratch):
    clean = landed_frame(spark, [FILES[0], FILES[1], b"name,age\n"])
    out = os.path.join(scratch, "strict")
    run_strict_etl(clean, out)
    rows = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert rows == [("Lena", "Voss", 7), ("Mara", "Quill", 34), ("Odo", "Brandt", 51)]


def test_strict_etl_fails_and_writes_nothing(spark, scratch):
    dirty = landed_frame(spark, [FILES[0], FILES[4]])
    out = os.path.join(scratch, "strict")
    with pytest.raises(Exception) as err:
        run_strict_etl(dirty, out)
    assert "invalid record" in str(err.value)
    committed = os.path.exists(os.path.join(out, "_SUCCESS"))
    parts = [p for p in os.listdir(out) if p.startswith("part-")] if os.path.exists(out) else []
    assert not committed and not parts


def test_map_records_chains_column_and_pandas_steps(spark):
    from tributary.operators.steps import pandas_step
    from tributary.plans.records import map_records, next_year, upper_name

    df = spark.createDataFrame([(1, "a b", 3), (2, None, None), (1, "a b", 3)], "person_id bigint, name string, age int")

    def initials(pdf):
        return pdf.assign(name=pdf["name"].map(lambda s: None if s is None else "".join(w[0] for w in s.split())))

    out = map_records(df, upper_name, next_year, pandas_step(initials, "person_id bigint, name string, age int"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "AB", 4), (1, "AB", 4), (2, None, None)]

    def drop_one(pdf):
        return pdf.iloc[1:]

    with pytest.raises(Exception):
        map_records(df, pandas_step(drop_one, "person_id bigint, name string, age int")).collect()


def test_outcomes_are_written_without_a_sort(spark, scratch):
    landed = landed_frame(spark, [b"name,age\nMara Quill,34\nMara,1\n"])  # made up for the test
    write_outcomes(people_outcomes(landed), f"{scratch}/out")
    assert read_people(spark, f"{scratch}/out").count() == read_quarantine(spark, f"{scratch}/out").count() == 1
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    written = [p for p in plans if f"{scratch}/out" in p and "InsertIntoHadoopFsRelationCommand" in p]
    assert written and "Sort" not in written[-1]
