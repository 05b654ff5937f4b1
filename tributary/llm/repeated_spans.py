"""Removal of long word spans that repeat an earlier document.

A de Bruijn graph over all runs of k words would have a node for nearly every
word.  It is compacted in two steps.  Each window of ``length`` words is
represented by the k-word run with the least hash in it, its anchor;
neighbouring windows with one anchor form an edge, a nonbranching path whose
content has one hash.  Joins find the edges that an earlier document has too.
Only where an anchor continues in several ways are windows looked up one by one.
Hashes only propose repeats: each comes with the place where its first document
has it, and words are removed only where they equal the words there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.llm.groups import small_batches
from tributary.llm.stored import stored
from tributary.llm.words import RunHasher, hash_words, split_words

K = 10
BATCH = 1 << 22  # bytes of text that a task handles at a time


def window_anchors(windows: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive numbers."""
    least, have = windows, 1
    while have < width:
        step = min(have, width - have)
        least, have = np.minimum(least[: len(least) - step], least[step:]), have + step
    return least


def edges_of(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """``(text, anchor, edge, start, windows)`` for all edges; ``start`` counts the text's words before it."""
    offsets, words = split_words(texts)
    hasher, k = RunHasher(hash_words(words)), min(K, length)
    if len(words) < length:
        return (np.zeros(0, np.int64),) * 5
    anchors = window_anchors(hasher.windows(k), length - k + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchors)]
    inside = np.arange(len(anchors)) + length <= offsets[text + 1]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    bounds = np.append(np.flatnonzero(new), len(anchors))
    counts = np.concatenate([[0], np.cumsum(inside)])[bounds]
    full = np.diff(counts) > 0
    start = bounds[:-1][full]
    end = start + np.diff(counts)[full]
    edge = hasher.runs(start, end + length - 1)
    return text[start], anchors[start].view(np.int64), edge.view(np.int64), start - offsets[text[start]], end - start


def merged_repeats(row: np.ndarray, start: np.ndarray, end: np.ndarray, source: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(first, end)``: overlapping spans of a row that continue one passage of a source, as one.

    ``at`` is where the source has each span; ``first`` picks each passage's first span.
    """
    order = np.lexsort((start, at - start, source, row))
    row, start, end, source, shift = row[order], start[order], end[order], source[order], (at - start)[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (source[1:] != source[:-1]) | (shift[1:] != shift[:-1])
    # Ends so far within each passage: groups are set apart by more than any end.
    apart = np.cumsum(new) * (end.max(initial=0) + 1)
    reach = np.maximum.accumulate(end + apart)
    new[1:] |= start[1:] + apart[1:] > reach[:-1]
    first = np.flatnonzero(new)
    return order[first], (reach - apart)[np.append(first[1:], len(row)) - 1] if len(row) else end


def equal_stretches(own: pa.DictionaryArray, places: np.ndarray, others: pa.DictionaryArray, passage: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(start, end)`` in ``own`` of each stretch of ``length`` words or more that equals the passage laid beside it."""
    known = pc.fill_null(pc.index_in(others.dictionary, value_set=own.dictionary), -1).to_numpy(zero_copy_only=False)
    equal = own.indices.to_numpy()[places] == known[others.indices.to_numpy()]
    new = np.ones(len(equal), bool)
    new[1:] = (equal[1:] != equal[:-1]) | (passage[1:] != passage[:-1])
    first = np.flatnonzero(new)
    size = np.diff(first, append=len(equal))
    sure = equal[first] & (size >= length)
    return places[first[sure]], places[first[sure]] + size[sure]


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Spans of ``docs (id long, content long, text)`` that repeat a row with a smaller id.

    Returns ``(id, content, spans)`` with the spans as ``{start, words}``: the place
    in the row and the words that the first such row has there, to compare.  Rows
    without a likely repeat are left out.  Spans may overlap.
    """

    def edges(batches):
        for batch in small_batches(batches, "text", BATCH):
            text, *columns = edges_of(batch.column("text"), length)
            row = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), batch.column("content").take(row), *(pa.array(c) for c in columns[:2]), *(pa.array(c.astype(np.int32)) for c in columns[2:])],
                names=["id", "content", "anchor", "edge", "start", "windows"],
            )

    every = stored(docs.mapInArrow(edges, "id long, content long, anchor long, edge long, start int, windows int"), "edges")
    # Joins with a stored table can split the rows of a passage that very many documents share.
    anchors = every.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("anchor")
    shared = stored(every.join(stored(anchors, "shared-anchors"), "anchor"), "shared-edges")
    first = shared.groupBy("anchor", "edge").agg(F.min(F.struct("id", "content", "start")).alias("first"))
    branching = first.groupBy("anchor").agg(F.count("*").alias("ways"))
    known = stored(shared.join(first.join(branching, "anchor"), ["anchor", "edge"]).where("first.id < id or ways > 1"), "known-edges")
    whole = known.where("first.id < id").select("id", "content", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"), "first")
    open_ = known.where("first.id = id").groupBy("id", "content").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))

    def windows(batches):
        for batch in small_batches(batches, "text", BATCH):
            offsets, words = split_words(batch.column("text"))
            hashes = RunHasher(hash_words(words)).windows(length)
            runs = batch.column("runs")
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(runs).to_numpy())
            start, n = runs.flatten().field(0).to_numpy().astype(np.int64), runs.flatten().field(1).to_numpy()
            at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            row = np.repeat(row, n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), batch.column("content").take(pa.array(row)), pa.array(hashes[offsets[row] + at].view(np.int64)), pa.array(at.astype(np.int32))],
                names=["id", "content", "hash", "start"],
            )

    single = docs.join(open_.hint("shuffle_hash"), ["id", "content"]).select("id", "content", "text", "runs")
    single = stored(single.mapInArrow(windows, "id long, content long, hash long, start int"), "windows")
    least = single.groupBy("hash").agg(F.min(F.struct("id", "content", "start")).alias("first"), F.max("id").alias("b")).where("first.id < b")
    single = single.join(stored(least, "shared-windows"), "hash").where("first.id < id").select("id", "content", "start", (F.col("start") + length).alias("end"), "first")
    # At most one span for each word of the row.
    spans = F.collect_list(F.struct("start", "end", F.col("first.id").alias("id"), F.col("first.content").alias("content"), F.col("first.start").alias("at")))
    likely = whole.unionByName(single).groupBy("id", "content").agg(spans.alias("spans"))

    def merge(batches):
        for batch in batches:
            spans = batch.column("spans")
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(spans).to_numpy())
            start, end, ids, contents, at = (c.to_numpy().astype(np.int64) for c in spans.flatten().flatten())
            _, source = np.unique(np.column_stack([ids, contents]), axis=0, return_inverse=True)
            first, end = merged_repeats(row, start, end, source.reshape(-1), at)
            own = pa.array(row[first])
            columns = start[first], ids[first], contents[first], at[first], at[first] + end - start[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(own), batch.column("content").take(own), *map(pa.array, columns)],
                names=["id", "content", "start", "first_id", "first_content", "first_start", "first_end"],
            )

    place = ["first_id", "first_content", "first_start", "first_end"]
    likely = stored(likely.mapInArrow(merge, "id long, content long, start long, first_id long, first_content long, first_start long, first_end long"), "likely-repeats")
    asked = likely.select(*place).distinct().groupBy(F.col("first_id").alias("id"), F.col("first_content").alias("content"))
    asked = asked.agg(F.collect_list(F.struct("first_start", "first_end")).alias("places"))

    def quote(batches):
        for batch in small_batches(batches, "text", BATCH):
            offsets, words = split_words(batch.column("text"))
            places = batch.column("places")
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(places).to_numpy())
            start, end = (c.to_numpy() for c in places.flatten().flatten())
            for at in range(0, max(len(row), 1), 1 << 10):
                some = slice(at, at + (1 << 10))
                n, own = (end - start)[some], pa.array(row[some])
                ends = np.concatenate([[0], np.cumsum(n)])
                picked = np.repeat((offsets[row] + start)[some] - ends[:-1], n) + np.arange(ends[-1])
                lists = pa.LargeListArray.from_arrays(pa.array(ends), words.take(pa.array(picked)).cast(pa.large_string()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(own), batch.column("content").take(own), pa.array(start[some]), pa.array(end[some]), pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                    names=[*place, "words"],
                )

    quoted = docs.join(asked.hint("shuffle_hash"), ["id", "content"]).select("id", "content", "text", "places")
    # Rows that are equal in id and text quote the same words.
    quoted = stored(quoted.mapInArrow(quote, "first_id long, first_content long, first_start long, first_end long, words string"), "first-passages")
    return likely.join(quoted, place).groupBy("id", "content").agg(F.collect_set(F.struct("start", "words")).alias("spans"))


def remove_repeated_spans(
    docs: DataFrame, length: int = 50, keep_layout: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each word in a window of ``length`` words that also starts in a document with a smaller id.

    Windows are judged on the texts as given.  Returns all rows and columns with
    the text's kept words joined by one space, and adds ``n_words`` and
    ``n_removed``.  With ``keep_layout``, texts that lose no word stay as they are.
    Null, empty and blank texts have no words.  Rows with equal ids don't count as
    earlier than each other, and null ids come last.
    """
    others = [f for f in docs.schema if f.name not in ("n_words", "n_removed")]
    key = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("__id"), F.xxhash64(text_col).alias("__content")
    rows = docs.select(key[0].alias("id"), key[1].alias("content"), F.col(text_col).alias("text"))
    spans = repeated_spans(rows, length).select(F.col("id").alias("__id"), F.col("content").alias("__content"), F.col("spans").alias("__spans"))
    names = [f.name for f in others]
    schema = StructType(others).add("n_words", "long").add("n_removed", "long")

    def keep(batches):
        for batch in small_batches(batches, text_col, BATCH):
            texts, spans = batch.column(text_col), batch.column("__spans")
            offsets, words = split_words(texts)
            row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
            start, first = spans.flatten().flatten()
            ends, first = split_words(first)
            passage = np.repeat(np.arange(len(row)), np.diff(ends))
            places = (offsets[row] + start.to_numpy() - ends[:-1])[passage] + np.arange(len(passage))
            change = np.zeros(len(words) + 1, np.int64)
            for at, by in zip(equal_stretches(words, places, first, passage, length), (1, -1)):
                np.add.at(change, at, by)
            kept = np.cumsum(change)[:-1] == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
            n, removed = np.diff(offsets), np.diff(offsets) - np.diff(ends)
            left = pa.LargeListArray.from_arrays(pa.array(ends), words.filter(pa.array(kept)).cast(pa.large_string()))
            new = pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(texts.type)
            if keep_layout:
                new = pc.if_else(pa.array(removed > 0), new, texts)
            columns = [new if name == text_col else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n), pa.array(removed)], names=schema.names)

    joined = docs.select(*names, *key).join(spans, ["__id", "__content"], "left").select(*names, "__spans")
    return joined.mapInArrow(keep, schema)
