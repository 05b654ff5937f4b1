import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tributary.llm.quality_rules import apply_quality_rules

WORD = re.compile("[^\x20\x09-\x0d]+")
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def faults(text):
    """The fixed rules, counted one word at a time."""
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts_match_a_plain_loop(spark, docs, texts):
    pick = random.Random(9)
    more = [" ".join(pick.choices("abc", k=n)) for n in (4, 5, 6, 30, 200)]
    more += ["one two three four five\n" * 3, "line |x|\nline |x|\n \n\t\n<b> & $5 #\x1c \x85x", "q w e r t y q w e r t", "a b c d e a b c d e f", "日 " * 9 + "本 é́  "]
    rows = [*texts, *((100 + i, t) for i, t in enumerate(more))]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(more, 100)), "doc_id long, text string"))
    every = every.withColumns({"row": F.lit(1), "id": F.lit("x"), "score": F.lit("y"), "buckets": F.lit(2)})
    got = apply_quality_rules(every, every.where("doc_id in (0, 8)")).collect()
    assert Counter((r.doc_id, *(r[c] for c in BASE)) for r in got) == Counter((i, *faults(t)) for i, t in rows)
    assert all(math.isfinite(r.score) and not (r.kept and r.base_failed) for r in got)


def test_texts_unlike_the_trusted_ones_are_dropped(spark):
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefgh", k=4)) for _ in range(300)]
    texts = [" ".join(w + "#$%" * (i % 3 == 0) for w in pick.choices(words, k=pick.randint(20, 80))) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trusted = docs.where("doc_id % 3 = 1")
    got = apply_quality_rules(docs, trusted).collect()
    assert all(r.kept == (r.doc_id % 3 > 0) for r in got)
    few = apply_quality_rules(docs, trusted, most_trusted=60).collect()
    assert all(r.kept == (r.doc_id % 3 > 0) for r in few) and {r.score for r in few} != {r.score for r in got}
    again = apply_quality_rules(docs.repartition(5), trusted)
    assert {(r.doc_id, r.score) for r in again.collect()} == {(r.doc_id, r.score) for r in got}


def test_without_trusted_or_any_documents(spark, docs):
    assert {r.score for r in apply_quality_rules(docs, docs.limit(0)).collect()} == {0.0}
    assert apply_quality_rules(docs.limit(0), docs).count() == 0
