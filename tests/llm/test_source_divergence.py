import random
import re
from collections import Counter, defaultdict

import pytest

from tributary.llm.source_divergence import source_divergence
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def f(a, b):
    return (a - b) ** 2 // (a + b)


def by_hand(rows, least, top):
    """The same comparison with one loop over every pair of sources and every term."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))
        counts[lang, source] += found
        docs[lang].update(found.keys())
    out = set()
    for lang in {g[0] for g in groups}:
        terms = [t for t, n in docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // total for t in terms}

        sources = sorted(s for x, s in groups if x == lang)
        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            parts = {
                "pair": [(sum(f(p[s][t], p[o][t]) for t in terms), o) for o in sources if o != s],
                "term": [(f(p[s][t], q[t]), t) for t in terms if counts[lang, s][t] and p[s][t] > q[t]],
            }
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, i, v, r) for r, (v, i) in enumerate(items[: top if part == "term" else None], 1)}
    return out


@pytest.mark.parametrize("least", [1, 3, 1000])
def test_divergence_matches_a_plain_loop(spark, least):
    pick = random.Random(3)
    words = ["Tide", "tide", "ÉTÉ", "été", "can't", "x9y", "日本", "rare"] + [f"{a}{b}" for a in "abcd" for b in "efgh"]
    rows = [
        (pick.choice(["en", "fr"]), pick.choice(["s1", "s2", "s3", "S4"]), " ".join(pick.choice(words[i % 7 :]) for _ in range(pick.randrange(30))))
        for i in range(120)
    ]
    rows += [(None, None, None), ("", "only", ""), ("en", "silent", "123 !!"), ("de", "a", "wort " * 3000), ("de", "b", "\x00wort\x7fwort"), *rows[:5]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, value int, item string").repartition(4)
    got = source_divergence(docs, least_docs=least, top_terms=4).collect()
    assert {tuple(r) for r in got} == by_hand(rows, least, 4) and len(got) == len(set(got))


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
