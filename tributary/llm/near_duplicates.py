"""Near-duplicate documents by MinHash signatures and an inverted join.

Texts with equal shingle sets form one class.  Each class is posted under some
coordinate-value pairs of its signature.  Within a posting list, signatures
that agree in enough coordinates make candidate groups, and only those groups'
full shingle sets are compared.

A pair at the wanted similarity agrees in ``MATCHES`` of the ``COORDINATES`` but
for a chance under 1 in 10,000.  Two signatures with so many agreements share
one of any ``COORDINATES - MATCHES + 1`` coordinates, so only these are posted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.groups import group_starts, groups_of, small_batches
from tributary.llm.stored import stored
from tributary.llm.words import RunHasher, hash_words, mix, plain_texts, split_words

COORDINATES, MATCHES = 32, 16
POSTED = COORDINATES - MATCHES + 1
SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
LIST_ROWS = 1024  # longer posting lists are compared in blocks of this size
BLOCK_SHINGLES = 400_000  # as are groups with more shingles


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, hashes)``: the distinct runs of ``k`` words of each text, A-Z in lower case.

    A shorter text has one run, all its words; a text without words has none.
    """
    offsets, words = split_words(pc.ascii_lower(plain_texts(texts)))
    hasher = RunHasher(hash_words(words))
    windows, sets = hasher.windows(k), []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sets.append(np.unique(windows[a : b - k + 1]) if b - a >= k else hasher.runs(np.array([a]), np.array([b]))[: b - a])
    return np.cumsum([0, *map(len, sets)]), np.concatenate(sets) if sets else np.zeros(0, np.uint64)


def fingerprints(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))])[offsets]
    return mix(np.diff(sums)).view(np.int64)


def signatures(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The MinHash signature of each set, as 32-bit values; zeros for an empty set."""
    out = np.zeros((len(offsets) - 1, COORDINATES), "<u4")
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        for j, seed in enumerate(SEEDS):
            out[full, j] = np.minimum.reduceat(hashes * seed, offsets[full]) >> np.uint64(32)
    return out


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each posting list, links that join the signatures agreeing in ``MATCHES`` coordinates."""
    for table in groups_of(batches, 3):
        starts = group_starts(table, 3)
        nodes = table.column("node").to_numpy()
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        first = np.repeat(starts[:-1], np.diff(starts))
        near = (marks == marks[first]).sum(1) >= MATCHES
        hit = near & (np.arange(len(nodes)) != first)
        a, b = [nodes[first[hit]]], [nodes[hit]]
        # Rows that agree with the first are linked already, so only the others are compared
        # with all rows.  In a list of two, the first comparison was the only one.
        for g in np.flatnonzero((np.add.reduceat(~near, starts[:-1]) > 0) & (np.diff(starts) > 2)):
            s = slice(starts[g], starts[g + 1])
            own = np.ascontiguousarray(marks[s].T)  # by coordinate: NumPy adds long rows much faster than many short ones
            label = np.where(near[s], 0, np.arange(own.shape[1]))
            for i in np.flatnonzero(label):
                if not label.any():
                    break
                agreements = (own == own[:, i : i + 1]).sum(0, dtype=np.uint8)
                for j in np.flatnonzero((agreements >= MATCHES) & (label != label[i])):
                    if label[j] != label[i]:
                        a.append(nodes[s][i : i + 1])
                        b.append(nodes[s][j : j + 1])
                        low, high = sorted((label[i], label[j]))
                        label[label == high] = low
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def similar_sets(offsets: np.ndarray, hashes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets with ``100 * common >= percent * union``, fewer than there are sets."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    _, shingle = np.unique(hashes, return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)[np.argsort(shingle, kind="stable")]
    ends = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    label, links = np.arange(n), []
    for i in range(n):
        if not label.any():
            break
        own = shingle[offsets[i] : offsets[i + 1]]
        lengths = ends[own + 1] - ends[own]
        at = np.repeat(ends[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(owner[at], minlength=n)
        for j in np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & (label != label[i])):
            if label[j] != label[i]:
                links.append((i, int(j)))
                low, high = sorted((label[i], label[j]))
                label[label == high] = low
    return links


def near_duplicates(docs: DataFrame, k: int = 4, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``k``-word runs are at least ``percent`` percent alike.

    Returns ``(id, n_shingles, component_id, kept)`` for each row: the size of its
    set, the smallest id it reaches over links, and whether that is its own.
    Texts without words (null, empty or blank) link with nothing.  Rows that
    repeat an id count one by one, and a null id is never the smallest unless
    nothing else is there.  Other columns are ignored.
    """
    found = _grouped(docs, k, percent, id_col, text_col)
    least = found.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    component = F.coalesce("least", "id")
    return found.join(least, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, k: int = 4, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of ``near_duplicates``, and every row whose text has no words.

    The row with the smallest id stays, null ids last.  Among rows with one id, the
    text's hash decides, and among those with one text too, the other columns.
    """
    found = _grouped(docs, k, percent, id_col, text_col).groupBy("component", "id", "content").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "content", "copies")).alias("first")
    kept = found.where("component is not null").groupBy("component").agg(first).select("first.id", "first.content", "first.copies")
    wordless = found.where("component is null").select("id", "content", F.lit(1).cast("long").alias("copies"))
    kept = stored(kept.unionByName(wordless).select(F.col("id").alias("__id"), F.col("content").alias("__content"), "copies"), "kept-rows")
    same = F.col(id_col).cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__content"))
    single = docs.join(kept.where("copies = 1").drop("copies").hint("shuffle_hash"), same).select(*docs.columns)
    copied = docs.join(kept.where("copies > 1").drop("copies").hint("shuffle_hash"), same)
    copied = copied.groupBy("__id", "__content").agg(F.min(F.struct(*docs.columns)).alias("__row")).select("__row.*")
    return single.unionByName(copied)


def _grouped(docs: DataFrame, k: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, content, n_shingles, component)`` for each row; ``content`` is the text's hash, and texts without words have no component."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    hashed = texts.withColumn("content", F.xxhash64("text"))

    def sketch(batches):
        for batch in small_batches(batches, 1):
            offsets, hashes = shingle_sets(batch.column(1), k)
            marks = [s.tobytes() for s in signatures(offsets, hashes)]
            columns = [batch.column(0), batch.column(2), pa.array(np.diff(offsets)), pa.array(fingerprints(offsets, hashes)), pa.array(marks, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "content", "n_shingles", "node", "signature"])

    sketches = stored(hashed.mapInArrow(sketch, "id long, content long, n_shingles long, node long, signature binary"), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("node", "n_shingles").agg(F.min("id").alias("id"), F.first("signature").alias("signature"))
    classes = stored(classes, "classes")

    def post(batches):
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u4").reshape(-1, COORDINATES)
            keys = mix(values[:, :POSTED].astype(np.uint64) << np.uint64(8) | np.arange(POSTED, dtype=np.uint64)).view(np.int64)
            low = pa.array([v.tobytes() for v in (values & 255).astype(np.uint8)], pa.binary())
            row = pa.array(np.repeat(np.arange(len(values)), POSTED))
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1)), batch.column(0).take(row), low.take(row)], names=["key", "node", "marks"])

    posts = classes.select("node", "signature").mapInArrow(post, "key long, node long, marks binary")
    sizes = posts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    posts = posts.join(sizes, "key").select("key", *_blocks(F.ceil(F.col("n") / LIST_ROWS), "node"), "node", "marks")
    links = posts.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(_agreeing, "a long, b long")
    groups = connected_components(links).withColumnRenamed("component", "grp")

    def compare(batches):
        for table in groups_of(batches, 3):
            starts = group_starts(table, 3)
            offsets, hashes = shingle_sets(table.column("text").combine_chunks(), k)
            nodes, a, b = table.column("node").to_numpy(), [], []
            # A repeated id can bring another text along.
            right = fingerprints(offsets, hashes) == nodes
            for s, e in zip(starts[:-1], starts[1:]):
                rows = s + np.flatnonzero(right[s:e])
                if len(rows) > 1:
                    own = np.concatenate([hashes[offsets[r] : offsets[r + 1]] for r in rows])
                    for i, j in similar_sets(np.cumsum([0, *np.diff(offsets)[rows]]), own, percent):
                        a.append(nodes[rows[i]])
                        b.append(nodes[rows[j]])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    members = groups.join(classes.select("node", "id", "n_shingles"), "node")
    totals = members.groupBy("grp").agg(F.sum("n_shingles").alias("total"))
    members = members.join(totals, "grp").select("grp", F.ceil(F.col("total") / BLOCK_SHINGLES).alias("blocks"), "node", "id")
    sets = texts.alias("t").join(members.hint("shuffle_hash").alias("m"), F.expr("t.id <=> m.id"))
    sets = sets.select("grp", *_blocks(F.col("blocks"), "node"), "node", "text")
    links = sets.repartition("grp", "low", "high").sortWithinPartitions("grp", "low", "high").mapInArrow(compare, "a long, b long")

    found = sketches.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    return found.select("id", "content", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).alias("component"))


def _blocks(blocks, by: str) -> tuple:
    """Columns ``low`` and ``high`` that bring the rows of every two blocks of a group together."""
    block = F.pmod(F.xxhash64(F.lit(1), by), F.greatest(blocks, F.lit(1)))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.greatest(blocks, F.lit(1)) - 1), lambda x: (x != block) | (blocks <= 1))
    pairs = F.transform(others, lambda x: F.struct(F.least(x, block).alias("low"), F.greatest(x, block).alias("high")))
    return (F.inline(pairs),)
