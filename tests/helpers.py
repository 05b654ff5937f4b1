"""Small builders shared by the tests."""

import datetime as dt

BASE = dt.datetime(2026, 10, 1)


def landed_frame(spark, contents, folder="/data/in"):
    """A landed-files frame from a list of byte strings, one file each."""
    rows = [
        (1000 + i, folder, f"f{i:03d}.csv", bytes(c), BASE + dt.timedelta(minutes=i), BASE + dt.timedelta(minutes=i))
        for i, c in enumerate(contents)
    ]
    return spark.createDataFrame(
        rows,
        "file_id bigint, folder string, file_name string, content binary, landed_at timestamp, modified_at timestamp",
    )


def bag(rows):
    from collections import Counter

    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)
