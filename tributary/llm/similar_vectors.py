"""Groups of nearly equal vectors, found by comparing all vectors of a label.

A label's vectors are dealt into shards, and blocks of them are compared with
every shard by matrix products.  No pair is left out.  At this shard size that
also takes far less time than walking a neighbour graph of each shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.groups import group_starts, groups_of
from tributary.llm.stored import stored

SHARD, QUERIES = 4096, 512


def near_pairs(queries: np.ndarray, vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All ``(query, vector)`` pairs of unit vectors with a cosine of ``least`` or more."""
    cosines = queries @ vectors.T
    near = cosines >= least
    # A matrix product can round the two orders of a pair differently, so close calls are summed again in one fixed order.
    query, node = np.nonzero(np.abs(cosines - least) <= 1e-12)
    for at in range(0, len(query), 1 << 12):
        q, v = query[at : at + (1 << 12)], node[at : at + (1 << 12)]
        near[q, v] = np.einsum("pd,pd->p", queries[q], vectors[v]) >= least
    return np.nonzero(near)


def _joined(query: np.ndarray, node: np.ndarray, names: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The least name that each query reaches over the found links, then that of each node."""
    label, other = names.copy(), others.copy()
    while True:
        before = label.copy()
        np.minimum.at(other, node, label[query])
        np.minimum.at(label, query, other[node])
        if (before == label).all():
            return np.concatenate([label, other])


def similar_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label with a cosine of ``least`` or more.

    Returns ``(id, n_links, component_id, kept)`` for each row: how many other rows
    it is linked with, the smallest id reachable over links, and whether that is
    its own.  Vectors that are null, zero, empty or hold null or non-finite
    components, and rows with a null label or id, link with nothing.  Equal vectors
    are searched once.  Vectors of different sizes aren't compared.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    v = F.transform("vector", lambda x: x.cast("double"))
    good = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = good & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    used = rows.where(good).select("id", F.struct("label", F.size("vector").alias("size")).alias("kind"), v.alias("v"))
    classes = used.groupBy("kind", "v").agg(F.count("*").alias("n")).withColumn("node", F.monotonically_increasing_id())
    classes = stored(classes, "vector-classes")
    sizes = classes.groupBy("kind").agg(F.count("*").alias("total"))
    kinds = stored(sizes.withColumn("kind_no", F.xxhash64("kind")), "vector-kinds")
    dealt = classes.join(kinds, "kind").select("kind_no", "total", "node", "n", "v")

    def packed(rows_each: int) -> DataFrame:
        """One row for about so many vectors of a kind."""
        part = F.pmod(F.xxhash64("node"), F.ceil(F.col("total") / rows_each))

        def pack(batches):
            for table in groups_of(batches, 2):
                starts = group_starts(table, 2)
                for s, e in zip(starts[:-1].tolist(), starts[1:].tolist()):
                    own = table.slice(s, e - s).combine_chunks()
                    flat = own.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(e - s, -1)
                    flat = flat / np.abs(flat).max(1, keepdims=True)  # so that squares neither overflow nor vanish
                    unit = flat / np.linalg.norm(flat, axis=1, keepdims=True)
                    yield pa.RecordBatch.from_arrays(
                        [own.column(0).combine_chunks().slice(0, 1), *(pa.array([x.astype(t).tobytes()], pa.binary()) for x, t in ((own.column("node").to_numpy(), np.int64), (own.column("n").to_numpy(), np.int64), (unit, np.float64)))],
                        names=["kind_no", "nodes", "counts", "vectors"],
                    )

        grouped = dealt.select("kind_no", part.alias("part"), "node", "n", "v").repartition("kind_no", "part").sortWithinPartitions("kind_no", "part")
        return grouped.mapInArrow(pack, "kind_no long, nodes binary, counts binary, vectors binary")

    shards = stored(packed(SHARD), "vector-shards")
    queries = packed(QUERIES).select("kind_no", F.col("nodes").alias("asked"), F.col("vectors").alias("queries"))

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                nodes, asked = np.frombuffer(row["nodes"], np.int64), np.frombuffer(row["asked"], np.int64)
                query, node = near_pairs(np.frombuffer(row["queries"]).reshape(len(asked), -1), np.frombuffer(row["vectors"]).reshape(len(nodes), -1), least)
                other = asked[query] != nodes[node]  # a vector's own copies are counted already
                query, node = query[other], node[other]
                links = np.bincount(query, weights=np.frombuffer(row["counts"], np.int64)[node], minlength=len(asked))
                both, reach = np.concatenate([asked, nodes]), _joined(query, node, asked, nodes)
                count = np.concatenate([links, np.zeros(len(nodes))]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(both), pa.array(reach), pa.array(count)], names=["a", "b", "links"])

    found = shards.join(queries, "kind_no").repartition(F.xxhash64("asked", "nodes")).drop("kind_no")
    found = stored(found.mapInArrow(search, "a long, b long, links long"), "vector-links")
    counts = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    groups = classes.join(counts, "node").join(connected_components(found), "node", "left")
    groups = groups.select("kind", "v", (F.col("n") - 1 + F.col("links")).alias("links"), F.coalesce("component", "node").alias("component"))
    members = used.join(groups, ["kind", "v"]).select("id", "links", "component")
    members = stored(members, "linked-vectors")
    smallest = members.groupBy("component").agg(F.min("id").alias("least"))
    linked = members.join(smallest, "component").select("id", F.col("links").alias("n_links"), F.col("least").alias("component_id"))
    alone = rows.where(~F.coalesce(good, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    every = linked.unionByName(alone)
    return every.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
