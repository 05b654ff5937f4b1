"""Ordered text that replaces the text of an earlier run."""

import os

import pytest

from tributary.sinks.text import current_text, read_ordered_text, replace_ordered_text


def test_a_run_replaces_the_one_before(spark, scratch):
    out = os.path.join(scratch, "out")
    os.makedirs(out)
    with open(os.path.join(out, "notes.txt"), "w") as other:
        other.write("not ours")
    assert current_text(spark, out) is None
    rows = spark.range(1000).selectExpr("id", "string(id) AS line")
    first = replace_ordered_text(rows, ["id"], "line", out, partitions=4)
    assert current_text(spark, out) == first
    second = replace_ordered_text(rows.where("id < 10"), ["id"], "line", out)
    assert current_text(spark, out) == second != first
    assert read_ordered_text(second) == "".join(f"{i}\n" for i in range(10))
    # Readers of the earlier text and files of others are not disturbed.
    assert read_ordered_text(first) == "".join(f"{i}\n" for i in range(1000))
    with open(os.path.join(out, "notes.txt")) as other:
        assert other.read() == "not ours"


def test_a_failed_run_leaves_the_current_text(spark, scratch):
    rows = spark.range(10).selectExpr("id", "string(id) AS line")
    kept = replace_ordered_text(rows, ["id"], "line", scratch)
    failing = rows.selectExpr("id", "IF(id = 7, raise_error('no line'), line) AS line")
    with pytest.raises(Exception, match="no line"):
        replace_ordered_text(failing, ["id"], "line", scratch)
    assert current_text(spark, scratch) == kept
