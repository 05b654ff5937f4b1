"""Streams: results after waves and restarts equal the batch results."""

import datetime as dt
import os
import random
import time

import pandas as pd
import pyarrow as pa
from brute import people_rows, running_products
from helpers import BASE
from tributary.sinks.callbacks import ParquetRecorder, deliver

# Records made up for the test.
CONTENTS = [
    b'name,age\n"Mara Quill",34\n"Odo Brandt",51\n"Lena Voss",27',
    b"age,name\n45,Ivo Castell\n73,Noor Haddad\n",
    b"name,age\nBad,1\nGood Name,x\n",
    b"name,age\n",
    b"",
    b"name,age\nEmil Strand,19\nAda Moreau,8\n",
    b'\xef\xbb\xbfname,age\r\n"Timo Falk",66\r\n',
    b"name,age\nRuth Okafor,90\n",
]


def factor_frame(spark, seed=1):
    rng = random.Random(seed)
    rows = []
    for s in range(1, 8):
        t = BASE
        for i in range(120):
            t = t + dt.timedelta(seconds=rng.choice([0, 1, 1, 5]))  # some equal arrival times
            seq = i * 3 + (rng.choice([-40, 0, 0, 0, 0]) if i > 20 else 0)  # some late rows
            rows.append((s, seq, rng.choice([1, 1, 2, -1, 3, None]), t))
    rows.append((50, 1, None, BASE))
    return spark.createDataFrame(rows, "series_id bigint, seq_no bigint, factor bigint, arrived_at timestamp")


def test_callbacks_are_idempotent(spark, scratch):
    df = spark.range(0, 5000, numPartitions=4).selectExpr("id as n")
    recorder = ParquetRecorder(os.path.join(scratch, "target"))
    deliver(df, recorder, epoch=1)
    deliver(df, recorder, epoch=1)  # a repeated delivery of the same batch
    got = sorted(r.n for r in recorder.read(spark).collect())
    assert got == list(range(5000))


def test_redelivered_rows_are_recorded_once_per_key(spark, scratch):
    df = spark.range(0, 30_000, numPartitions=2).selectExpr("id as n")
    recorder = ParquetRecorder(os.path.join(scratch, "target"), keys=["n"])
    deliver(df, recorder, epoch=1)
    assert len([f for f in os.listdir(recorder.path) if f.endswith(".parquet")]) == 2  # one for each task
    deliver(df.repartition(5), recorder, epoch=1)  # the same rows, dealt over other tasks
    assert sorted(r.n for r in recorder.read(spark).collect()) == list(range(30_000))


class _NoState:
    exists = False

    def update(self, values):
        self.values = values


def _long_series(factors):
    n = len(factors)
    at = pd.to_datetime(range(n), unit="s")
    return pd.DataFrame({"series_id": 1, "seq_no": range(n), "factor": factors, "present": True, "arrived_at": at})
