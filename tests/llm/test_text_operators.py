import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from corpus_pipeline import drop_near_duplicates
from tributary.llm.near_duplicates import near_duplicates
from tributary.llm.packing import pack_documents, plan_slots
from tributary.llm.repeated_spans import edges_of, remove_repeated_spans
from tributary.llm.secrets import redact, scan_secrets
from tributary.llm.sentence_pieces import pieces_with_check
from tributary.llm.token_files import decode_ids, encode_ids, read_token_files, write_token_files
from tributary.llm.words import BASE

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_packing_places_every_id_once(docs, texts, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    rows = pack_documents(docs, path, capacity=512).collect()
    plain = [[*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 0] for _, t in texts]
    want = Counter()
    for (i, _), ids in zip(texts, plain):
        first = len(ids) % 512 or 512
        for piece, at in enumerate([0, *range(first, len(ids), 512)]):
            part = ids[at : first if piece == 0 else at + 512]
            want[i, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    full = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert full.get(r.sequence_id, 0) == r.offset
        full[r.sequence_id] = r.offset + r.length
    assert max(full.values()) <= 512 and len(full) <= sum(full.values()) // 512 + 2
    assert pack_documents(docs.limit(0), path).count() == 0


def test_plan_takes_the_tightest_room():
    slots = plan_slots({7: 1, 6: 1, 3: 1, 4: 1}, 10)
    assert {(s[0], s[4], s[5]) for s in slots} == {(7, 0, 0), (6, 1, 0), (4, 1, 6), (3, 0, 7)}


def test_token_files_round_trip(spark, docs, texts, tokenizers, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    write_token_files(docs, f"{scratch}/ids", path)
    rows = sorted(read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(path)
    want = Counter((i, np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t in texts)
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == want
    assert [r.doc_id if r.doc_id is not None else -1 for r in rows] == sorted(-1 if i is None else i for i, _ in texts)
    assert [r.start for r in rows] == [sum(len(q.ids) // 4 for q in rows[:k]) for k in range(len(rows))]


def test_damaged_ids_are_noticed():
    ids = np.random.default_rng(0).zipf(1.3, 5000).clip(0, 60_000).astype(np.uint32)
    row = encode_ids(ids) | {"part": 0, "segment": 0}
    assert (decode_ids(row) == ids).all()
    words = bytearray(row["words"])
    words[len(words) // 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(row | {"words": bytes(words)})


def test_sentence_pieces_match_the_library(docs, texts, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=path)
    rows = pieces_with_check(docs, path).collect()
    assert Counter((r.doc_id, bytes(r.pieces)) for r in rows) == Counter((i, np.array(plain.encode(t or ""), "<u4").tobytes()) for i, t in texts)
    assert all(r.round_trip for r in rows)


def test_secrets_and_ledger(spark, scratch):
    # Credentials made up for the test.
    texts = ["password=token:abcdefghijklmnop", "API_KEY = 'abcdefghijkl' " * 2, "AKIA" + "Z" * 14, "AKIA" + "Z" * 13, "0123456789abcdef", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[1]])], "doc_id long, text string")
    ledger = f"{scratch}/ledger"
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_secrets(docs, ledger).collect()}
    assert found[0] == found[3] == found[5] == found[6] == []
    assert found[1] == found[7] == [("assign", 0, 23), ("assign", 25, 48)]
    assert found[2] == [("access", 0, 18)] and found[4] == [("hex", 0, 16)]
    before = spark.read.parquet(ledger).count()
    again = scan_secrets(docs.union(spark.createDataFrame([(9, "new text")], docs.schema)), ledger)
    assert again.count() == 9 and spark.read.parquet(ledger).count() == before + 1
    clean = {r.doc_id: r.text for r in redact(docs, scan_secrets(docs, ledger)).collect()}
    assert clean[1] == "[secret]' [secret]' " and clean[5] is None and clean[0] == texts[0]


def test_repeated_spans_match_brute_force(docs, texts):
    last = 1 << 62
    words = [(last if i is None else i, WORD.findall(t or "")) for i, t in texts]
    first = {}
    for i, w in sorted(words, key=lambda x: x[0]):
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j : j + 50]), i)
    want = Counter()
    for i, w in words:
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j : j + 50])] < i for k in range(j, j + 50)}
        want[None if i == last else i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    rows = remove_repeated_spans(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in rows) == want
    assert sum(r.n_removed for r in rows) > 300
    assert remove_repeated_spans(docs.limit(0)).count() == 0


def same_hash_passages() -> tuple[str, str]:
    """Two different passages of 50 made-up words with one hash, and the same 20 words at the end."""
    names = [f"w{i}" for i in range(200_000)]
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in names], np.uint64)
    order = np.argsort(hashes << np.uint64(32))
    apart = hashes[order[1:]] - hashes[order[:-1]]
    pick = int(np.argmax(apart & (~apart + np.uint64(1))))  # the two words whose hashes agree in most low bits
    pair = [names[order[pick]], names[order[pick + 1]]]
    choices = np.random.default_rng(4).integers(0, 2, (400_000, 30))
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(29, BASE)]))
    sums = (choices.astype(np.uint64) * (powers * apart[pick])).sum(1, dtype=np.uint64)
    order = np.argsort(sums, kind="stable")
    for i in np.flatnonzero(sums[order[1:]] == sums[order[:-1]]):
        a, b = choices[order[i]], choices[order[i + 1]]
        if (a != b).any():
            for seed in range(50):
                end = " ".join(f"end{seed}.{i}" for i in range(20))
                one, two = (" ".join([*(pair[c] for c in x), end]) for x in (a, b))
                edges = [edges_of(pa.array([t]), 50) for t in (one, two)]
                if edges[0][1] == edges[1][1] and edges[0][2] == edges[1][2]:
                    return one, two
    raise AssertionError("no such passages")


def test_passages_with_one_hash_but_other_words_stay(spark):
    one, two = same_hash_passages()
    assert one != two
    docs = spark.createDataFrame([(1, one), (2, two), (3, one + " more")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_spans(docs).collect()} == {1: one, 2: two, 3: "more"}


def test_near_duplicates(docs, texts):
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    groups = {r.doc_id: (r.component_id, r.kept) for r in rows}
    assert groups[0] == (0, True) and groups[1] == groups[2] == (0, False)
    assert groups[6] == (6, True) and groups[7] == (6, False)
    assert all(groups[i] == (i, True) for i in (3, 4, 5, 8, 9, 12))
    assert {r.n_shingles for r in rows if r.doc_id in (3, 4, 5)} == {0}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark, texts):
    base, edited, other = texts[0][1], texts[2][1], texts[12][1]
    rows = [(1, base, "b"), (1, base, "a"), (1, edited, "c"), (None, base, "d"), (None, other, "e"), (None, other + " end", "f"), (None, "", "g"), (None, "", "h"), (5, None, "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = drop_near_duplicates(spark, docs, "").collect()
    assert len(got) == 5 and {r.source for r in got} > {"g", "h", "i"}
    assert sum(r.doc_id == 1 for r in got) == 1 and sum(r.source in "ef" for r in got) == 1
    assert not {r.source for r in got} & {"b", "d"}
