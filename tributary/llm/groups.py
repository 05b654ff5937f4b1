"""Batches of bounded size, and whole groups of sorted rows, inside Arrow tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def release_memory() -> None:
    """Give memory that is no longer used back to the system.

    Spark keeps Python workers for later tasks, and what they hold adds up.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], text: int | str, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The same rows with about ``size`` bytes of text, or one longer text, to a batch.

    An empty batch is passed on as it is.  Memory is released after the last one.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy().astype(np.int64))
        at = 0
        while at < batch.num_rows or not batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            if not batch.num_rows:
                break
            at = to
    release_memory()


def groups_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of whole groups from sorted batches; the first ``keys`` columns tell the groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(i)[-1] for i in range(keys)]
        same = np.ones(batch.num_rows, bool)
        for i in range(keys):
            same &= pc.equal(batch.column(i), last[i]).to_numpy(zero_copy_only=False)
        cut = int(np.argmax(same))
        if held and (cut or any(held[-1].column(i)[-1] != last[i] for i in range(keys))):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def group_starts(table: pa.Table, keys: int) -> np.ndarray:
    """Where each group begins in a table of whole groups, and its end."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for i in range(keys):
        values = table.column(i).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)
