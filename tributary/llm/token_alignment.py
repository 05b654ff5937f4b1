"""Which tokens of two tokenizers stand for the same bytes.

Both token lists of a text are flattened, their lengths in bytes summed up, and
the places where both have a token end found by a hash join.  These places cut
the tokens into groups.  Tokens of a group are linked, and a link counts by the
number of documents that hold it.  Batches count their own links first; Spark
merges the counts and hands each batch those of its links.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.groups import small_batches
from tributary.llm.stored import stored
from tributary.llm.tokens import byte_letters, encoder
from tributary.llm.words import plain_texts

BLOCK_SCHEMA = (
    "block long, pairs array<struct<pair:long,n:long>>, docs array<struct<id:{},n_a:long,n_b:long,n_groups:long,"
    "n_links:long,groups_sha256:string,links:binary,times:binary>>"
)
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Aligner:
    """Aligns the tokens of a byte-level tokenizer file (A) and a sentence piece model (B)."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = encoder(byte_path, plain=True), SentencePieceProcessor(model_file=piece_path)
        with open(byte_path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        raw = {letter: byte for byte, letter in byte_letters().items()}
        known = {i: bytes(raw[c] for c in token) for token, i in vocabulary.items() if all(c in raw for c in token)}
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes_a = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())
        self.bytes_b = pa.array(
            [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.large_binary()
        )
        ids = range(max(len(self.bytes_a), len(self.bytes_b)))
        self.written = pa.array([f"{i}{end}" for end in (",", "|", ";", "") for i in ids], pa.large_binary())
        self.ids = len(ids)

    def tokens(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """``(a, b, whole)``: lists of ids, empty but for the texts whose bytes both give back."""
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        ends, ids = self.a.encode(spaced)
        a = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(ids))
        b = pa.array(self.b.encode(texts.to_pylist(), num_threads=1), pa.large_list(pa.uint32()))
        whole, spaced = pc.not_equal(texts, ""), spaced.cast(pa.large_binary())
        for lists, surface in ((a, self.bytes_a), (b, self.bytes_b)):
            joined = pc.binary_join(pa.LargeListArray.from_arrays(lists.offsets, surface.take(lists.values)), pa.scalar(b"", pa.large_binary()))
            whole = pc.and_(whole, pc.equal(joined, spaced))
        return a.filter(whole), b.filter(whole), np.flatnonzero(whole)

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], list[str], pa.Table]:
        """``(counts, digests, links)`` of texts; ``links`` holds each text's distinct pairs and how often it has them."""
        a, b, whole = self.tokens(texts)
        sides = []
        for lists, surface in ((a, self.bytes_a), (b, self.bytes_b)):
            ids = lists.flatten()
            # Texts follow each other without gaps, so an end in the running total tells the text and the place in it.
            end = pc.cumulative_sum(pc.binary_length(surface).take(ids))
            sides.append((ids.to_numpy(), pc.list_parent_indices(lists).to_numpy(), end))
        (ids_a, doc_a, end_a), (ids_b, doc_b, end_b) = sides
        right = pa.table({"end": end_b, "j": np.arange(len(ids_b))})
        shared = pa.table({"end": end_a, "i": np.arange(len(ids_a))}).join(right, "end", join_type="inner", use_threads=False)
        last_a, last_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
        last_a[shared["i"].to_numpy()] = last_b[shared["j"].to_numpy()] = True
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b

        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        one = (size_a == 1) & (size_b == 1) if len(size_a) else np.zeros(0, bool)
        alone_a, alone_b = one[group_a], one[group_b]
        # In longer groups, equal ids are counted before they are paired.
        rest = [
            pa.table({"group": g[~alone], "doc": d[~alone], side: i[~alone]}).group_by(["group", "doc", side], use_threads=False).aggregate([([], "count_all")])
            for side, g, d, i, alone in (("a", group_a, doc_a, ids_a, alone_a), ("b", group_b, doc_b, ids_b, alone_b))
        ]
        some = rest[0].join(rest[1].drop(["doc"]), "group", join_type="inner", right_suffix="_b", use_threads=False)
        doc = np.concatenate([doc_a[alone_a], some["doc"].to_numpy()])
        pair = np.concatenate([ids_a[alone_a], some["a"].to_numpy()]).astype(np.int64) << 32 | np.concatenate([ids_b[alone_b], some["b"].to_numpy()])
        times = np.concatenate([np.ones(int(alone_a.sum()), np.int64), some["count_all"].to_numpy() * some["count_all_b"].to_numpy()])
        links = pa.table({"doc": whole[doc], "pair": pair, "times": times}).group_by(["doc", "pair"], use_threads=False).aggregate([("times", "sum")])

        every = len(texts)
        counts = {
            "n_a": np.bincount(whole[doc_a], minlength=every), "n_b": np.bincount(whole[doc_b], minlength=every),
            "n_groups": np.bincount(whole[doc_a[last_a]], minlength=every),
            "n_links": np.bincount(whole[doc], weights=times, minlength=every).astype(np.int64),
        }
        digests = [""] * every
        for i, digest in zip(whole.tolist(), self.digests(ids_a, ids_b, last_a, last_b, group_a, group_b, size_a, size_b, doc_a, doc_b, len(whole))):
            digests[i] = digest
        return counts, digests, links

    def digests(self, ids_a, ids_b, last_a, last_b, group_a, group_b, size_a, size_b, doc_a, doc_b, texts: int) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        at_a = np.arange(len(ids_a)) + (np.cumsum(size_b) - size_b)[group_a]
        at_b = np.arange(len(ids_b)) + np.cumsum(size_a)[group_b]
        of_text = np.cumsum(np.bincount(doc_a, minlength=texts) + np.bincount(doc_b, minlength=texts))
        written = np.empty(len(ids_a) + len(ids_b), np.int64)
        written[at_a] = ids_a + last_a * self.ids
        written[at_b] = ids_b + 2 * last_b * self.ids
        written[of_text - 1] += self.ids  # the last group has no sign after it
        text = self.written.take(pa.array(written))
        _, places, data = text.buffers()
        if data is None:
            return []
        ends = np.frombuffer(places, np.int64)[np.concatenate([[0], of_text])].tolist()
        view = memoryview(data)
        return [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The aligner of two files, loaded once per Python worker."""
    return Aligner(byte_path, piece_path)


def _in_one_row(columns: dict[str, pa.Array], size: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), pa.StructArray.from_arrays(list(columns.values()), names=list(columns)))


def _aligned_blocks(docs: DataFrame, byte_path: str, piece_path: str, block_bytes: int) -> DataFrame:
    """One row per batch of texts: its distinct links with their documents, and each document's part in them."""

    def align(batches):
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, "text", block_bytes):
            counts, digests, links = aligner(byte_path, piece_path).align(plain_texts(batch.column("text")))
            links = links.sort_by("doc")
            pairs = links["pair"].combine_chunks().dictionary_encode()
            ends = np.searchsorted(links["doc"].to_numpy(), np.arange(batch.num_rows + 1))
            own = [links["times_sum"].to_numpy().astype("<u4"), pairs.indices.to_numpy().astype("<u4")]
            times, places = (pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(x)]) for x in own)
            rows = {"id": batch.column("id"), **{c: pa.array(counts[c], pa.int64()) for c in COUNTS}, "groups_sha256": pa.array(digests, pa.string())}
            held = {"pair": pairs.dictionary, "n": pa.array(np.bincount(own[1], minlength=len(pairs.dictionary)), pa.int64())}
            columns = [_in_one_row(held, len(pairs.dictionary)), _in_one_row({**rows, "links": places, "times": times}, batch.num_rows)]
            yield pa.RecordBatch.from_arrays([pa.array([block]), *columns], names=["block", "pairs", "docs"])
            block += 1

    return docs.mapInArrow(align, BLOCK_SCHEMA.format(docs.schema["id"].dataType.simpleString()))


def align_tokenizers(
    docs: DataFrame, byte_path: str, piece_path: str, block_bytes: int = 1 << 21, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens of two tokenizers in every text, and rate the links by the whole corpus.

    A encodes a space and the text by the byte-level tokenizer file, B the text by
    the sentence piece model.  Names of special tokens are ordinary text.  Groups
    end where tokens of both end; all A and B tokens of a group are linked.  The
    count of a pair of ids is the number of documents that hold it linked.

    Returns the id column, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose count is the highest of their A id), ``count_sum`` (over links)
    and ``groups_sha256`` (of the groups as ``a1,a2|b1;a3|b2,b3``).  Null and empty
    texts, and texts whose bytes the tokens don't give back, have zeros and an
    empty string.  Each row counts as a document, also with a null or repeated id;
    other columns are ignored.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = stored(_aligned_blocks(docs, byte_path, piece_path, block_bytes), "aligned-blocks")
    pairs = blocks.select("block", F.posexplode("pairs").alias("place", "p")).select("block", "place", "p.pair", "p.n")
    counts = stored(pairs.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("a", F.shiftright("pair", 32)), "link-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    rated = stored(counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "rated-links")
    # At most one entry for each link of a batch, so these lists are as bounded as the batches.
    ratings = pairs.join(rated, "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("rated"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, {''.join(f'{c} long, ' for c in (*COUNTS, 'n_best', 'count_sum'))}groups_sha256 string"

    def rate(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                rated, rows = batch.column("rated").slice(i, 1).flatten(), batch.column("docs").slice(i, 1).flatten()
                count = rated.field("count").to_numpy() if len(rated) else np.zeros(0, np.int64)
                best = rated.field("best").to_numpy(zero_copy_only=False) if len(rated) else np.zeros(0, bool)
                sums = []
                for links, times in zip(rows.field("links"), rows.field("times")):
                    place, n = np.frombuffer(links.as_buffer(), "<u4"), np.frombuffer(times.as_buffer(), "<u4").astype(np.int64)
                    sums.append((int(n[best[place]].sum()), int((n * count[place]).sum())))
                n_best, count_sum = (pa.array(x, pa.int64()) for x in np.array(sums, np.int64).reshape(-1, 2).T)
                yield pa.RecordBatch.from_arrays(
                    [rows.field("id"), *(rows.field(c) for c in COUNTS), n_best, count_sum, rows.field("groups_sha256")],
                    names=["id", *COUNTS, "n_best", "count_sum", "groups_sha256"],
                )

    found = blocks.select("block", "docs").join(ratings, "block", "left").select("docs", "rated").mapInArrow(rate, schema)
    return found.withColumnRenamed("id", id_col)
