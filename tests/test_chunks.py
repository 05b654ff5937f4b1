"""Chunked ordered scans: boundary carries checked against brute force.

Every frame here has one hot key holding about a third of the rows, and
partition coalescing is switched off so that the key really spans many
chunks and the carries across chunk boundaries are exercised.
"""

import datetime as dt
import random
from collections import defaultdict
from contextlib import contextmanager
from tributary.plans.watch import next_landing

BASE = dt.datetime(2026, 11, 1)


@contextmanager
def uncoalesced(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _landings(spark, seed=5):
    rng = random.Random(seed)
    rows = []
    fid = 1000
    for i in range(900):
        # One name in one folder takes about a third of all landings.
        hot = i % 3 == 0
        folder = "/srv/a" if hot or rng.random() < 0.5 else "/srv/b"
        name = "hot.csv" if hot else f"f{rng.randrange(60)}.csv"
        # Coarse times give equal landed_at values, broken by file_id.
        at = BASE + dt.timedelta(minutes=rng.randrange(400))
        fid += rng.randrange(1, 5)
        rows.append((fid, folder, name, at))
    return rows


def test_next_landing_matches_brute_force(spark):
    rows = _landings(spark)
    df = spark.createDataFrame(rows, "file_id bigint, folder string, file_name string, landed_at timestamp")
    by_name = defaultdict(list)
    for fid, folder, name, at in rows:
        by_name[(folder, name)].append((at, fid))
    expected = {}
    for group in by_name.values():
        group.sort()
        for (at, fid), nxt in zip(group, group[1:] + [None]):
            expected[fid] = None if nxt is None else nxt[0]
    with uncoalesced(spark):
        got = {r.file_id: r.next_landed_at for r in next_landing(df).collect()}
    assert got == expected
