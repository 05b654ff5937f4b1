"""Encoding to sentence pieces by matching all pieces against a suffix array.

The distinct words of a batch are joined into one text whose suffixes are
sorted by their first characters.  A binary search for each piece gives the
places where it occurs, as edges.  Merging then relaxes the edges of all words
at once: the best edge over two neighbouring symbols of a word joins them.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from tributary.llm.groups import small_batches
from tributary.llm.words import plain_texts

SPACE = "▁"
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
WORDS = 1 << 16  # indexed together; their places fit 30 bits


def unused_mark(texts: pa.Array) -> str:
    """A character that none of the texts holds.

    Batches are smaller than the number of characters in the two planes for private use.
    """
    marks = map(chr, chain(range(0xE000, 0xF900), range(0xF0000, 0x10FFFE)))
    return next(c for c in marks if not pc.any(pc.match_substring(texts, c)).as_py())


class PieceEncoder:
    """The pieces of a byte-pair model file with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        special = {i for i in every if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.ids = {model.id_to_piece(i): i for i in every if i not in special}
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.pieces = [p for p in self.ids if len(p) > 1]
        self.piece_ids = np.array([self.ids[p] for p in self.pieces])
        # The higher score merges first.
        self.rank = np.unique([-model.get_score(self.ids[p]) for p in self.pieces], return_inverse=True)[1]
        self.letters = np.unique([ord(c) for p in self.pieces for c in p])
        self.longest = max(map(len, self.pieces))
        points = np.zeros((len(self.pieces), self.longest), np.uint32)
        for row, piece in zip(points, self.pieces):
            row[: len(piece)] = [ord(c) for c in piece]
        self.points, self.lengths = points, np.array(list(map(len, self.pieces)))
        # Texts are cut only where no piece reaches over.
        after_letter = {p[i + 1] for p in self.pieces for i in range(len(p) - 1) if re.match(LETTER, p[i])}
        marks = "".join(re.escape(c) for c in ".,;:!?&%$#*|()\n" if c not in after_letter)
        whole_words = not any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        self.cuts = f"({LETTER})([{marks}])|({SPACE}+)" if whole_words and marks else None
        surface = [p.replace(SPACE, " ").encode() for p in map(model.id_to_piece, every)]
        for i in special:
            surface[i] = b""
        for b, i in enumerate(self.bytes):
            surface[i] = bytes([b])
        self.surface = pa.array(surface, pa.large_binary())

    def edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(starts, pieces)`` of all occurrences of pieces in an array of code points."""
        known = np.intersect1d(np.unique(text), self.letters)
        bits = int(len(known) + 1).bit_length()
        each = 64 // bits  # letters to a number
        numbers = -(-self.longest // each)

        def packed(points: np.ndarray, fill: int) -> np.ndarray:
            # Other letters are in no piece; they share the code after the last.
            at = np.minimum(np.searchsorted(known, points), max(0, len(known) - 1))
            code = np.where(known[at] == points, at + 1, len(known) + 1) if len(known) else np.ones_like(points)
            return np.where(points == 0, fill, code).astype(np.uint64)

        code = np.concatenate([packed(text, len(known) + 1), np.zeros(numbers * each, np.uint64)])
        n = len(text)
        key = code[:n].copy()
        have = 1
        for j in range(1, each):
            key = key << np.uint64(bits) | code[j : n + j]
            have += 1
        later = np.concatenate([key, np.zeros(numbers * each, np.uint64)])
        keys = [later[i * each : n + i * each] for i in range(numbers)]
        suffixes = np.lexsort(keys[::-1])
        low_codes = packed(self.points, 0)
        usable = np.ones(len(self.pieces), bool)
        for j in range(self.longest):
            usable &= low_codes[:, j] <= len(known)
        last = np.uint64((1 << bits) - 1)
        start, end = np.zeros(len(self.pieces), np.int64), np.full(len(self.pieces), n)
        for i in range(numbers):
            column = keys[i][suffixes]
            low, high = np.zeros(len(self.pieces), np.uint64), np.zeros(len(self.pieces), np.uint64)
            for j in range(i * each, (i + 1) * each):
                c = low_codes[:, j] if j < self.longest else np.zeros(len(self.pieces), np.uint64)
                low, high = low << np.uint64(bits) | c, high << np.uint64(bits) | np.where(c > 0, c, last)
            if i == 0:
                start, end = np.searchsorted(column, low), np.searchsorted(column, high, "right")
            else:
                for p in np.flatnonzero((self.lengths > i * each) & usable & (start < end)):
                    part = column[start[p] : end[p]]
                    start[p], end[p] = start[p] + np.searchsorted(part, low[p]), start[p] + np.searchsorted(part, high[p], "right")
        found = np.flatnonzero(usable & (start < end))
        counts = (end - start)[found]
        at = np.repeat(start[found] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return suffixes[at], np.repeat(found, counts)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(offsets, ids)`` of the pieces of each word."""
        text = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(sizes + 1) - sizes - 1
        word = np.repeat(np.arange(len(words)), sizes + 1)
        start, piece = self.edges(np.where(np.arange(len(text)) == np.repeat(begin + sizes, sizes + 1), 0x110000, text))
        # By word, then by the order of merging, then from the left.
        order = np.argsort(word[start] << 46 | self.rank[piece] << 30 | start)
        start, piece = start[order], piece[order]
        end = start + self.lengths[piece]
        follows, symbol = np.arange(1, len(text) + 3), np.full(len(text) + 2, -1)
        alive = np.ones(len(text) + 2, bool)
        while len(start):
            ready = np.flatnonzero(follows[follows[start]] == end)
            first = ready[np.diff(word[start[ready]], prepend=-1) != 0]
            if not len(first):
                break
            alive[follows[start[first]]] = False
            follows[start[first]], symbol[start[first]] = end[first], self.piece_ids[piece[first]]
            left = alive[start] & alive[end] & (follows[start] < end)
            start, end, piece = start[left], end[left], piece[left]
        alive[begin + sizes], alive[len(text) :] = False, False
        at = np.flatnonzero(alive)
        ids, single = symbol[at], np.flatnonzero(symbol[at] < 0)
        n = np.ones(len(at), np.int64)
        points, which = np.unique(text[at[single]], return_inverse=True)
        codes = [[self.ids[c]] if (c := chr(p)) in self.ids else self.bytes[list(c.encode("utf-8", "replace"))].tolist() for p in points.tolist()]
        lengths = np.array([len(c) for c in codes], np.int64)
        if len(single):
            n[single] = lengths[which]
        out = np.repeat(ids, n)
        places = np.cumsum(n) - n
        for k in range(4):
            some = np.flatnonzero(lengths > k)
            if len(some):
                value = np.array([c[k] if len(c) > k else 0 for c in codes])
                hit = single[lengths[which] > k]
                out[places[hit] + k] = value[which[lengths[which] > k]]
        totals = np.bincount(word[at], weights=n, minlength=len(words)).astype(np.int64)
        return np.concatenate([[0], np.cumsum(totals)]), out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(offsets, ids)`` of the pieces of each text; a null or empty text has none."""
        texts = plain_texts(texts)
        mark = unused_mark(texts)
        marked = pc.replace_substring(texts, " ", SPACE)
        marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(SPACE, pa.large_string()), marked, pa.scalar("", pa.large_string())))
        if self.cuts:
            marked = pc.replace_substring_regex(marked, self.cuts, f"\\1{mark}\\2\\3")
        cut = pc.split_pattern(marked, mark)
        words = cut.flatten().dictionary_encode()
        distinct, sizes, ids = words.dictionary.to_pylist(), [], []
        for at in range(0, len(distinct), WORDS):
            ends, some = self.encode_words(distinct[at : at + WORDS])
            sizes.append(np.diff(ends))
            ids.append(some)
        sizes, flat = np.concatenate([np.zeros(0, np.int64), *sizes]), np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.uint32)
        starts, index = np.cumsum(sizes) - sizes, words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[index])])
        every = flat[np.repeat(starts[index] - ends[:-1], sizes[index]) + np.arange(ends[-1])]
        return ends[cut.offsets.to_numpy() - cut.offsets[0].as_py()], every

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """The texts of lists of ids; bytes that aren't UTF-8 become U+FFFD."""
        lists = pa.LargeListArray.from_arrays(pa.array(offsets), self.surface.take(pa.array(ids)))
        raw = pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))
        try:
            texts = raw.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([b.decode("utf-8", "replace") for b in raw.to_pylist()], pa.large_string())
        return pc.replace_substring_regex(texts, r"\A ", "").cast(pa.string())


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, loaded once per Python worker."""
    return PieceEncoder(path)


def _replaced(df: DataFrame, old: str, new: str, kind, change) -> DataFrame:
    schema = StructType([f for f in df.schema if f.name not in (old, new)]).add(new, kind)

    def run(batches):
        for batch in small_batches(batches, old):
            kept = [n for n in schema.names if n != new]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), change(batch.column(old))], names=[*kept, new])

    return df.mapInArrow(run, schema)


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``pieces``: its ids as little-endian unsigned 32-bit numbers.

    Null and empty texts have no ids; rows and other columns stay as they are,
    but for an earlier column ``pieces``.
    """

    def change(texts: pa.Array) -> pa.Array:
        offsets, ids = piece_encoder(model_path).encode(texts)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])

    return _replaced(docs, text_col, "pieces", BinaryType(), change)


def decode_pieces(encoded: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Replace ``pieces``, as ``encode_pieces`` writes them, by their text."""

    def change(pieces: pa.Array) -> pa.Array:
        offsets = np.cumsum([0, *pc.fill_null(pc.binary_length(pieces), 0).to_pylist()]) // 4
        return piece_encoder(model_path).decode(offsets, np.frombuffer(b"".join(p or b"" for p in pieces.to_pylist()), "<u4"))

    return _replaced(encoded, "pieces", text_col, StringType(), change)


def pieces_with_check(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, pieces, round_trip)``: the pieces of each text, and whether they decode to it (null counts as empty)."""
    digest = F.sha2(F.coalesce(text_col, F.lit("")), 256)
    encoded = encode_pieces(docs.select(id_col, text_col, digest.alias("digest")), model_path, text_col)
    decoded = decode_pieces(encoded.withColumn("ids", F.col("pieces")), model_path, text_col)
    return decoded.select(id_col, F.col("ids").alias("pieces"), (F.sha2(text_col, 256) == F.col("digest")).alias("round_trip"))
