"""Best-fit packing of documents into training sequences of a fixed size.

The plan is made over the histogram of piece lengths, so its size depends on
the sequence size and not on the number of documents.  Pieces then take their
planned places by joining on their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.groups import small_batches
from tributary.llm.stored import stored
from tributary.llm.tokens import encoder, with_end

SLOT_COLUMNS = "length int, first_rank long, end_rank long, per_sequence int, first_sequence long, first_offset int"


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple]:
    """Best-fit decreasing over ``{length: count}``.

    Lengths go from long to short, each into the open sequences with the least
    room that still fits.  Sequences of equal content are handled as one run
    ``(first, n)``.  Each returned row ``(length, first_rank, end_rank,
    per_sequence, first_sequence, first_offset)`` places the pieces of that
    length and those ranks, ``per_sequence`` to a sequence.
    """
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for room in [*range(length, capacity), capacity]:
            each = room // length
            while left:
                if room == capacity:
                    run = (sequences, -(-left // each))
                    sequences += run[1]
                elif rooms[room]:
                    run = rooms[room].pop()
                else:
                    break
                first, n = run
                used = min(n, -(-left // each))
                placed = min(left, used * each)
                slots.append((length, rank, rank + placed, each, first, capacity - room))
                full, rest = divmod(placed, each)
                for at, k, taken in ((first, full, each), (first + full, int(rest > 0), rest), (first + used, n - used, 0)):
                    if k:
                        rooms[room - taken * length].append((at, k))
                rank, left = rank + placed, left - placed
            if not left:
                break
    return slots


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's ids with ``end_id`` appended, as pieces of at most ``capacity``.

    Longer documents are cut so that only the first piece may be shorter.
    ``part`` and ``part_rank`` number the pieces of equal length within the task.
    """
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length int, ids_crc32 long, part int, part_rank long"

    def cut(batches):
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in small_batches(batches, 1, 1 << 22):
            offsets, ids = with_end(*encoder(tokenizer_path).encode(batch.column(1)), end_id)
            raw = memoryview(ids.astype("<u4").tobytes())
            row, out = [], []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                at, piece = a, 0
                while at < b:
                    to = at + ((b - at) % capacity or capacity)
                    row.append(i)
                    out.append((piece, at - a, to - at, zlib.crc32(raw[4 * at : 4 * to]), part, seen[to - at]))
                    seen[to - at] += 1
                    at, piece = to, piece + 1
            columns = np.array(out, dtype=np.int64).reshape(-1, 6).T
            kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(c).cast(k) for c, k in zip(columns, kinds))],
                names=[id_col, "piece", "start", "length", "ids_crc32", "part", "part_rank"],
            )

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` token ids as best fit finds.

    Returns one row per piece: the id column, ``piece``, ``start`` (its place in
    the document), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its
    place in the sequence, without gaps from 0).  Null and empty texts are packed
    as the end id alone.  Every input row counts as a document of its own, also
    with a null or repeated id, and other columns are ignored.  An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    # At most one row for each length up to the capacity comes to the driver.
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = F.broadcast(spark.createDataFrame(plan_slots(counts, capacity), SLOT_COLUMNS))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(first, ["length", "part"]).withColumn("rank", F.col("before") + F.col("part_rank"))
    placed = ranked.join(slots, "length").where("rank >= first_rank and rank < end_rank")
    return placed.select(
        id_col,
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        "ids_crc32",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias("offset"),
    )
