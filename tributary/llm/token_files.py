"""Token ids as compressed files: a static range asymmetric numeral system.

A file row holds a segment of whole documents.  The ids of a segment share one
frequency table and are dealt to blocks, each with a coder state of its own, so
blocks decode independently; here numpy steps through all blocks of a segment
at once.  Each block starts from a checkpoint (its state and its first word),
and a checksum over the decoded ids of each segment guards the result.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.groups import small_batches
from tributary.llm.tokens import encoder, with_end

LOW = np.uint64(1 << 31)  # states stay in [LOW, LOW << 32) and move 32-bit words
WORD = np.uint64(32)
BLOCKS = 1024
SEGMENT_IDS = 1 << 22
FILE_SCHEMA = (
    "part int, segment int, first_id long, doc_ids array<long>, sizes array<long>, n_ids long, "
    "symbols binary, shares binary, bits int, states binary, ends binary, words binary, checksum long"
)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """``(symbols, shares, bits)``: the ids that occur and their shares of ``2**bits``, each at least 1."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    bits = min(22, max(12, int(len(symbols) - 1).bit_length() + 4))
    total = 1 << bits
    shares = np.maximum(1, counts * (total - len(symbols)) // max(1, counts.sum())).astype(np.int64)
    shares[np.argmax(shares)] += total - shares.sum()
    return symbols.astype("<u4"), shares.astype("<u4"), bits


def encode_ids(ids: np.ndarray) -> dict:
    """One segment of at least one id, as the fields of a file row."""
    symbols, shares, bits = frequency_table(ids)
    steps = -(-len(ids) // BLOCKS)
    grid = np.zeros(steps * BLOCKS, dtype=np.int64)
    place = np.zeros(int(symbols[-1]) + 1, np.int64)
    place[symbols] = np.arange(len(symbols))
    grid[: len(ids)] = place[ids]  # the rest is padding
    grid = grid.reshape(BLOCKS, steps)
    share = shares.astype(np.uint64)
    first = np.cumsum(share) - share
    shift = np.uint64(bits)
    state = np.full(BLOCKS, LOW)
    words, moved = np.zeros((steps, BLOCKS), dtype="<u4"), np.zeros((steps, BLOCKS), dtype=bool)
    for t in range(steps - 1, -1, -1):
        f, c = share[grid[:, t]], first[grid[:, t]]
        full = state >= (LOW >> shift << WORD) * f
        words[t], moved[t] = state & np.uint64(0xFFFFFFFF), full
        state = np.where(full, state >> WORD, state)
        q = state // f
        state = (q << shift) + (state - q * f) + c
    return {
        "n_ids": len(ids), "symbols": symbols.tobytes(), "shares": shares.tobytes(), "bits": bits,
        "states": state.astype("<u8").tobytes(), "ends": moved.sum(0).cumsum().astype("<u4").tobytes(),
        "words": words.T[moved.T].tobytes(), "checksum": zlib.crc32(ids.astype("<u4").tobytes()),
    }


def decode_ids(row: dict) -> np.ndarray:
    """The ids of one file row; raises ValueError if they differ from what was written."""
    symbols, share = np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["shares"], "<u4").astype(np.uint64)
    shift, mask = np.uint64(row["bits"]), np.uint64((1 << row["bits"]) - 1)
    of_slot = np.repeat(np.arange(len(symbols)), share.astype(np.int64))
    first = np.cumsum(share) - share
    state = np.frombuffer(row["states"], "<u8").astype(np.uint64)
    at = np.concatenate([[0], np.frombuffer(row["ends"], "<u4")[:-1]]).astype(np.int64)
    words = np.append(np.frombuffer(row["words"], "<u4"), 0).astype(np.uint64)
    steps = -(-row["n_ids"] // BLOCKS)
    out = np.empty((steps, BLOCKS), dtype="<u4")
    for t in range(steps):
        slot = state & mask
        s = of_slot[slot.astype(np.int64)]
        out[t] = symbols[s]
        state = share[s] * (state >> shift) + slot - first[s]
        low = state < LOW
        state = np.where(low, (state << WORD) | words[np.minimum(at, len(words) - 1)], state)
        at += low
    ids = out.T.reshape(-1)[: row["n_ids"]]
    if zlib.crc32(ids.tobytes()) != row["checksum"]:
        raise ValueError(f"damaged token file: part {row['part']}, segment {row['segment']}")
    return ids


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the ids of all documents, in ascending id order, to a new folder ``path``.

    Each document's ids end with ``end_id``; null and empty texts have that id
    alone.  Rows with equal ids are all written, next to each other, and null ids
    come first.  Other columns are ignored.
    """

    def segments(batches):
        from pyspark import TaskContext

        part, segment, held = TaskContext.get().partitionId(), 0, []

        def row():
            ids = np.concatenate([h[2] for h in held])
            out = {
                "part": part, "segment": segment, "first_id": held[0][0][0],
                "doc_ids": [d for h in held for d in h[0]], "sizes": [int(n) for h in held for n in h[1]],
            } | encode_ids(ids)
            return pa.RecordBatch.from_pylist([out], schema=arrow)

        size = 0
        for batch in small_batches(batches, 1):
            offsets, ids = with_end(*encoder(tokenizer_path).encode(batch.column(1)), end_id)
            names, a = batch.column(0).to_pylist(), 0
            while a < len(names):
                b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + SEGMENT_IDS - size, "right")) - 1)
                held.append((names[a:b], np.diff(offsets[a : b + 1]), ids[offsets[a] : offsets[b]].astype(np.uint32)))
                size, a = size + len(held[-1][2]), b
                if a < len(names) or size >= SEGMENT_IDS:
                    yield row()
                    held, size, segment = [], 0, segment + 1
        if held:
            yield row()

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(FILE_SCHEMA))
    ordered = docs.select(F.col(id_col).cast("long"), text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(segments, FILE_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in written files: ``doc_id``, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One small row per segment of millions of ids, so this side can be broadcast.
    in_part = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    over_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.sum("n").over(over_parts).alias("of_parts"))
    starts = (
        files.select("part", "segment", F.sum("n_ids").over(in_part).alias("of_segments"))
        .join(parts, "part")
        .select("part", "segment", (F.coalesce("of_parts", F.lit(0)) + F.coalesce("of_segments", F.lit(0))).alias("segment_start"))
    )

    def documents(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ends = np.cumsum([0, *row["sizes"]])
                raw = pa.py_buffer(decode_ids(row).tobytes())
                for a in range(0, len(row["sizes"]), 1000):
                    to = ends[a : a + 1001]
                    n = len(to) - 1
                    places = pa.py_buffer((4 * (to - to[0])).astype(np.int32).tobytes())
                    held = raw.slice(4 * int(to[0]), 4 * int(to[-1] - to[0]))
                    lists = pa.BinaryArray.from_buffers(pa.binary(), n, [None, places, held])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][a : a + n], pa.int64()), pa.array([row["part"]] * n, pa.int32()),
                         pa.array([row["segment"]] * n, pa.int32()), pa.array(to[:-1], pa.int64()), lists],
                        names=["doc_id", "part", "segment", "place", "ids"],
                    )

    decoded = files.mapInArrow(documents, "doc_id long, part int, segment int, place long, ids binary")
    return decoded.join(F.broadcast(starts), ["part", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("place")).alias("start"), "ids"
    )
