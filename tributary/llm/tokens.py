"""Exact token ids for whole batches, with each distinct piece encoded once."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tributary.llm.words import plain_texts

CUT = "\x00"
KEPT_PIECES = 400_000
# Cut before a space that a non-space follows, and between a letter and a
# punctuation mark.  No token of the supported tokenizers spans these places.
CUTS = (
    r"([A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}])([\n!-&(-/:-;=?@\[\]*])"
    r"|( [^\t-\r\x1c- \x{85}\p{Z}])"
)
LETTERS = re.compile("( ?)([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)")


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class BatchEncoder:
    """Encodes texts to the ids that the tokenizer file gives for each of them.

    Byte-level tokenizers split texts into words before they merge, so equal
    words always get equal ids.  A batch is cut into such pieces, and only its
    distinct pieces are encoded.  Other tokenizer files encode whole texts.  With
    ``plain``, the names of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = spec["pre_tokenizer"] or {}
        names = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        self.lower = names == ["NFC", "Replace", "Lowercase"]
        whole_words = steps.get("type") == "ByteLevel" and steps["use_regex"] and not steps["add_prefix_space"]
        lower_words = self.lower and [s["type"] for s in steps.get("pretokenizers", [])] == ["Split", "ByteLevel"]
        self.by_piece = lower_words or (whole_words and spec["normalizer"] is None)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        # Pieces of earlier batches: piece i has the ids flat[ends[i]:ends[i + 1]].
        self.known: dict[str, int] = {}
        self.ends, self.flat = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that aren't known yet."""
        found: list[list[int]] = [[]] * len(pieces)
        tokenize, rest = self.model.tokenize, []
        for i, piece in enumerate(pieces):
            word = LETTERS.fullmatch(piece)
            if word is None:
                rest.append(i)
                continue
            text = word[2].lower() if self.lower else piece
            if not text.isascii() or text[0] == " ":
                text = text.encode().decode("latin-1").translate(self.letters)
            found[i] = [t.id for t in tokenize(text)]
        for at in range(0, len(rest), 20_000):
            some = rest[at : at + 20_000]
            for i, ids in zip(some, self._plain([pieces[i] for i in some])):
                found[i] = ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.flat = np.concatenate([self.flat, ids])

    def _keep(self, pieces: list[str], places: np.ndarray) -> np.ndarray:
        """Forget all pieces but these, and return their new places."""
        sizes = self.ends[places + 1] - self.ends[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        self.flat = self.flat[np.repeat(self.ends[places] - ends[:-1], sizes) + np.arange(ends[-1])]
        self.ends, self.known = ends, dict(zip(pieces, range(len(pieces))))
        return np.arange(len(pieces))

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of distinct pieces lie among the known ones."""
        known = self.known
        new = [piece for piece in pieces if piece not in known]
        if new:
            self._learn(new)
        places = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
        return self._keep(pieces, places) if len(known) > KEPT_PIECES else places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(offsets, ids)``: text ``i`` has the ids ``ids[offsets[i]:offsets[i + 1]]``.

        A null text counts as empty.
        """
        texts = plain_texts(texts)
        if not self.by_piece or pc.any(pc.match_substring(texts, CUT)).as_py():
            lists = self._plain(texts.to_pylist())
            offsets = np.cumsum([0, *map(len, lists)], dtype=np.int64)
            return offsets, np.array([i for ids in lists for i in ids], dtype=np.uint32)
        cut = pc.split_pattern(pc.replace_substring_regex(texts, CUTS, f"\\1{CUT}\\2\\3"), CUT)
        words = cut.flatten().dictionary_encode()
        places = self._places(words.dictionary.to_pylist())[words.indices.to_numpy()]
        starts, lengths = self.ends[places], self.ends[places + 1] - self.ends[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.flat[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return ends[cut.offsets.to_numpy() - cut.offsets[0].as_py()], ids


@lru_cache(maxsize=2)
def encoder(path: str, plain: bool = False) -> BatchEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return BatchEncoder(path, plain)


def with_end(offsets: np.ndarray, ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same lists with the id ``end`` appended to each."""
    return offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end)
