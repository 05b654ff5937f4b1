"""Plan shapes: filters reach the scan, no single-partition steps on big sides."""

import os

from helpers import landed_frame
from tributary.plans import files, people, watch
from tributary.sources.tables import spread_scan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_folder_filter_reaches_parquet_scan(spark, data_dir):
    landed = people.landed_files(spark, os.path.join(data_dir, "sf0.001"), "/srv/landing/people/verified")
    plan = _plan(landed)
    assert "PushedFilters: [IsNotNull(folder), EqualTo(folder,/srv/landing/people/verified)]" in plan
    assert "content" in plan and "modified_at" not in plan


def _landings(spark, n=400):
    return spark.range(n).selectExpr(
        "id as file_id",
        "'/srv/a' as folder",
        "concat('f', id % 7, '.csv') as file_name",
        "timestamp_micros(1790000000000000 + id * 1000000) as landed_at",
    )


def test_next_landing_carry_is_broadcast(spark):
    plan = _plan(watch.next_landing(_landings(spark)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_declared_header_rows_cut_each_file_once(spark):
    landed = landed_frame(spark, [b"name,age\nA B,1", b"age,name\n2,C D", b"name,age\nE,x"])
    plan = _plan(people.declared_header_rows(landed))
    assert plan.count("Generate") == 1
    assert "Union" not in plan and "Exchange" not in plan
    outcomes = sorted(r.outcome for r in people.declared_header_rows(landed).collect())
    assert outcomes == ["quarantine", "rejected", "valid"]


def test_flagship_decode_has_no_shuffle_and_no_python(spark):
    landed = landed_frame(spark, [b"name,age\nA B,1\n", b"age,name\n2,C D\n"])
    plan = _plan(people.strict_people(landed))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_file_report_counts_within_each_row(spark, data_dir):
    plan = _plan(files.csv_file_report(spark, os.path.join(data_dir, "sf0.001")))
    assert "Exchange" not in plan and "Generate" not in plan and "Sort" not in plan


def test_folder_status_shuffles_one_row_per_file_at_most(spark, data_dir):
    plan = _plan(people.strict_folder_status(spark, os.path.join(data_dir, "sf0.001")))
    assert "Generate" not in plan and plan.count("Exchange") == 1


def test_scans_are_spread_only_where_the_session_says_so(spark):
    df = spark.range(0, 100, numPartitions=2)
    assert "Exchange" not in _plan(spread_scan(df))
    spark.conf.set("tributary.scan.tasks", "6")
    try:
        assert spread_scan(df).rdd.getNumPartitions() == 6
    finally:
        spark.conf.unset("tributary.scan.tasks")
