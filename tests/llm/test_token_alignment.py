import hashlib
import json
import os
from collections import Counter

from tributary.llm.token_alignment import align_tokenizers
from tributary.llm.tokens import byte_letters


def by_hand(texts, byte_path, piece_path):
    """The same alignment one token at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
    a.encode_special_tokens = True
    with open(byte_path, encoding="utf-8") as f:
        names = {i: t for t, i in json.load(f)["model"]["vocab"].items()}
    raw = {letter: byte for byte, letter in byte_letters().items()}
    aligned, held = [], Counter()
    for _, text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(raw[c] for c in names[i]) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        groups, i, j = [], 0, 0
        if b"".join(bytes_a) == b"".join(bytes_b) == (" " + (text or "")).encode():
            while i < len(ids_a):
                group, left = ([ids_a[i]], [ids_b[j]]), len(bytes_a[i]) - len(bytes_b[j])
                i, j = i + 1, j + 1
                while left:
                    if left < 0:
                        group[0].append(ids_a[i])
                        left, i = left + len(bytes_a[i]), i + 1
                    else:
                        group[1].append(ids_b[j])
                        left, j = left - len(bytes_b[j]), j + 1
                groups.append(group)
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        aligned.append((groups, links))
        held.update(set(links))
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    for (i, _), (groups, links) in zip(texts, aligned):
        written = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        yield (
            i, sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), len(links), sum(held[x] == best[x[0]] for x in links),
            sum(held[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


def test_alignment_matches_a_plain_loop(spark, texts, tokenizers):
    paths = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    more = ["<|endoftext|> <s> </s> <unk>", " leading  spaces ", "a▁b", "naïve café — “quoted” 12345 67890", "🙂🙃 ½ ́x", "\t\n\n x", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 20]
    rows = [*texts, *enumerate(more, 100), (200, texts[0][1])]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, pair int, id string").repartition(3)
    for size in (1 << 22, 1000):
        got = align_tokenizers(docs, *paths, block_bytes=size)
        assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        assert Counter(map(tuple, got.collect())) == Counter(by_hand(rows, *paths))
    assert align_tokenizers(docs.limit(0), *paths).count() == 0
