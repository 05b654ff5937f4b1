"""Exact nearest vectors by inner product, with a vector-approximation file.

The file holds each vector twice: as small cells, which bound its score for a
query, and exactly.  A query scans all cells of a block, then reads exact
vectors from the best bound down until no other can reach its best ``k``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.stored import stored

CELLS = 16
BLOCK = 4096
FILE_SCHEMA = "size int, ids binary, low binary, step binary, cells binary, vectors binary"


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, v)`` as doubles, without null ids and vectors that are null, empty or hold null or non-finite components."""
    v = F.transform(vector_col, lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & (F.size("v") > 0)).where(~bad)


def blocks_of(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of equal size, up to ``rows`` to a row of the file."""

    def pack(batches):
        held: dict[int, list] = {}

        def row(size, items):
            ids, x = np.concatenate([i for i, _ in items]), np.concatenate([x for _, x in items])
            low = x.min(0)
            step = np.maximum((x.max(0) - low) / CELLS, 1e-300)
            cells = np.clip((x - low) / step, 0, CELLS - 1).astype(np.uint8)
            return pa.RecordBatch.from_pylist(
                [{"size": size, "ids": ids.tobytes(), "low": low.tobytes(), "step": step.tobytes(), "cells": cells.tobytes(), "vectors": x.tobytes()}],
                schema=pa.schema([("size", pa.int32()), *((n, pa.binary()) for n in ("ids", "low", "step", "cells", "vectors"))]),
            )

        for batch in batches:
            ids, v = batch.column("id").to_numpy(), batch.column("v")
            sizes, flat = np.diff(v.offsets.to_numpy()), v.flatten().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                own = sizes == size
                x = flat[np.repeat(own, sizes)].reshape(-1, size)
                for at in range(0, len(x), rows):
                    held.setdefault(size, []).append((ids[own][at : at + rows], x[at : at + rows]))
                    if sum(len(i) for i, _ in held[size]) >= rows:
                        yield row(size, held.pop(size))
        for size, items in held.items():
            yield row(size, items)

    return vectors.select("id", "v").mapInArrow(pack, FILE_SCHEMA)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, block: dict, k: int) -> list[tuple[int, int, int]]:
    """``(query, vector, score)`` for the best ``k`` of the block for each query, more only in ties."""
    size = block["size"]
    ids, low, step = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["low"]), np.frombuffer(block["step"])
    vectors = np.frombuffer(block["vectors"]).reshape(-1, size)
    middle = low + (np.frombuffer(block["cells"], np.uint8).reshape(-1, size) + 0.5) * step
    score, spread = queries @ middle.T, np.abs(queries) @ (step / 2)
    out = []
    # Room for rounding in the bounds; scores themselves are sums of whole numbers.
    upper = score + (spread * (1 + 1e-9) + 1e-9 * (np.abs(queries) @ np.abs(middle).max(0)) + 1)[:, None]
    exact_in_doubles = float((np.abs(queries).max(0, initial=0) * np.abs(vectors).max(0, initial=0)).sum()) < 2**53
    for q, query_id in enumerate(query_ids.tolist()):
        order = np.argsort(-upper[q], kind="stable")
        order = order[ids[order] != query_id]
        got, at, n = np.zeros(0), 0, 4 * k
        while at < len(order) and (len(got) < k or upper[q, order[at]] >= np.partition(got, len(got) - k)[len(got) - k]):
            some = vectors[order[at : at + n]]
            new = some @ queries[q] if exact_in_doubles else np.array([float(sum(int(a) * int(b) for a, b in zip(v, queries[q]))) for v in some])
            got, at, n = np.append(got, new), at + len(some), 2 * n
        if len(got):
            least = np.partition(got, len(got) - min(k, len(got)))[len(got) - min(k, len(got))]
            top = np.flatnonzero(got >= least)
            top = top[np.lexsort((ids[order[top]], -got[top]))][:k]
            out += [(query_id, int(ids[order[i]]), int(np.clip(got[i], -(2.0**63), 2.0**63 - 1024))) for i in top]
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` other vectors with the highest inner product, for each query vector.

    Components count as ``floor(scale * x)``.  Returns ``query_id``, ``rank`` from 1,
    the id column and ``score``, ties going to the smaller id; with fewer than ``k``
    others, all.  Null vectors and those with null or non-finite components take no
    part, and only vectors of one size are compared.  A query is never its own
    neighbour, nor are other rows with its id.
    """

    def scaled(df):
        rows = whole_vectors(df, id_col, vector_col)
        return rows.withColumn("v", F.transform("v", lambda x: _floor(x * scale)))

    file = stored(blocks_of(scaled(vectors), BLOCK), "vector-approximations")
    asked = stored(blocks_of(scaled(queries), 512), "vector-queries").select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                found = best_of_block(np.frombuffer(block["queries"]).reshape(-1, block["size"]), np.frombuffer(block["query_ids"], np.int64), block, k)
                yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)], names=["query_id", id_col, "score"])

    # Every block of queries meets every block of vectors of its size.
    found = file.join(asked, "size").mapInArrow(search, f"query_id long, {id_col} long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def _floor(x):
    # floor() of a double gives a long, which large values don't fit.
    return F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)
