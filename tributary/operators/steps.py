"""One-to-one steps for ``df.transform`` chains."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def pandas_step(fn: Callable, schema: str) -> Callable[[DataFrame], DataFrame]:
    """A one-to-one step from a pandas function, for logic that column
    expressions cannot state.

    ``fn`` maps a pandas DataFrame to one with the same number of rows and
    the columns of ``schema``.  It runs on the executors on Arrow batches
    (``mapInPandas``), never row by row.  A batch whose row count changes
    fails the job, since a one-to-one step must keep every row.
    """

    def step(df: DataFrame) -> DataFrame:
        def run(batches):
            for pdf in batches:
                out = fn(pdf)
                if len(out) != len(pdf):
                    raise ValueError(f"a one-to-one step returned {len(out)} rows for {len(pdf)}")
                yield out

        return df.mapInPandas(run, schema)

    return step
