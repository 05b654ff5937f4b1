"""People rows through time, against the folder listings and a plain search."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tributary.plans.history import file_periods, people_history
from tributary.plans.people import csv_people_etl_quarantine
from tributary.plans.watch import folder_listing_at


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_each_moment_equals_the_folder_listing(spark, data_dir, tables):
    tables = os.path.join(data_dir, tables)
    history = people_history(spark, tables).cache()
    people = csv_people_etl_quarantine(spark, tables)
    assert history.count() == people.count()
    for at in (dt.datetime(2026, 10, 20, tzinfo=dt.UTC), dt.datetime(2026, 12, 1, 7, tzinfo=dt.UTC), dt.datetime(2027, 2, 1, tzinfo=dt.UTC)):
        then = history.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        listed = people.join(folder_listing_at(spark, tables, at).select("file_id"), "file_id").select(people.columns)
        assert then.select(people.columns).exceptAll(listed).isEmpty() and then.count() == listed.count() > 0


def test_periods_of_a_name_that_lands_and_vanishes_often(spark):
    def at(n):
        return dt.datetime(2026, 10, 1, tzinfo=dt.UTC) + dt.timedelta(seconds=n)

    landed = [(i, "/in", "a.csv", at(i // 2 * 2)) for i in range(400)] + [(1000, "/in", "b.csv", at(5)), (1001, "/in/", "b.csv", at(5))]
    gone = [("/in", "/in/a.csv", "Deletion", at(n)) for n in range(0, 400, 3)] + [("/in", "/in/b.csv", "Deletion", at(n)) for n in (1, 4, 9, 9)]
    events = [*gone, ("/in", "/in/b.csv", "Creation", at(6))]
    files = spark.createDataFrame(landed, "file_id long, folder string, file_name string, landed_at timestamp")
    got = file_periods(files, spark.createDataFrame(events, "folder string, path string, change string, observed_at timestamp"))
    want = set()
    for i, folder, name, start in landed:
        later = [t for j, f, n, t in landed if (f, n) == (folder, name) and (t, j) > (start, i)]
        later += [t for _, path, _, t in gone if path == f"{folder}/{name}" and t >= start]
        want.add((i, min(later).timestamp() if later else None))
    assert {(r[0], r[1]) for r in got.select("file_id", F.unix_micros("valid_to") / 1e6).collect()} == want
