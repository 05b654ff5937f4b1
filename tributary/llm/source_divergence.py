"""How far the sources of each language diverge in the terms that they use.

Every source gets a smoothed share for each kept term of its language.  Two
sources are compared by the squared difference of their shares over all terms.
Most terms are absent from most sources, so the sum over all terms starts from
the value for two absent terms, and terms that do occur correct it.  Terms that
several sources share are rows of ``(source, share)``, which form a prefix tree:
equal rows count once with their number, and each node corrects the pairs with
its ancestors once for all the rows that pass through it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.groups import small_batches
from tributary.llm.stored import stored
from tributary.llm.words import plain_texts, split_words

WHOLE = 1_000_000_000
# Lower case for A-Z, the other letters and all bytes above 127 as they are, a space for the rest.
FOLDED = np.array([b if b > 127 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 32 for b in range(256)], np.uint8)


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """``(offsets, terms)``: runs of letters and non-ASCII characters, with only A-Z in lower case."""
    texts = plain_texts(texts)
    _, places, data = texts.buffers()
    if data is None:
        return split_words(texts)
    folded = pa.py_buffer(FOLDED[np.frombuffer(data, np.uint8)])
    return split_words(pa.LargeStringArray.from_buffers(len(texts), places, folded, offset=texts.offset))


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, n_docs)`` of ``docs (lang, source, text)``, counted per batch before the shuffle."""

    def count(batches):
        for batch in small_batches(batches, "text"):
            offsets, terms = split_terms(batch.column("text"))
            groups = pa.table({"lang": batch.column("lang"), "source": batch.column("source"), "doc": np.arange(batch.num_rows)})
            used = pa.table({"doc": np.repeat(np.arange(batch.num_rows), np.diff(offsets)), "code": terms.indices})
            used = used.group_by(["doc", "code"], use_threads=False).aggregate([([], "count_all")])
            used = used.append_column("lang", groups["lang"].take(used["doc"])).append_column("source", groups["source"].take(used["doc"]))
            used = used.group_by(["lang", "source", "code"], use_threads=False).aggregate([("count_all", "sum"), ([], "count_all")])
            found = [used["lang"], used["source"], terms.dictionary.cast(pa.string()).take(used["code"]), used["count_all_sum"], used["count_all"]]
            yield from pa.table(found, names=["lang", "source", "term", "n", "n_docs"]).to_batches()

    counts = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: Column | str, total: str, terms: str) -> Column:
    """The smoothed share of a term with count ``n``, in whole billionths."""
    parts = ((F.col(n) if isinstance(n, str) else n) + 2).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", parts, (F.col(total) + 2 * F.col(terms)).cast("decimal(20,0)")) + 1


def distance(p: str, q: str) -> Column:
    """The squared difference of two shares over their sum, rounded down."""
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))")


def tree_corrections(ends: np.ndarray, source: np.ndarray, p: np.ndarray, p0: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(a, b, value)``: summed corrections of source pairs from sorted rows of sources.

    Row ``i`` holds the entries ``ends[i]`` to ``ends[i + 1]`` and stands for
    ``times[i]`` terms.  Neighbouring rows with a common start share its nodes.
    """

    def f(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (x - y) ** 2 // (x + y)

    starts, sizes = ends[:-1], np.diff(ends)
    out, shared = [], np.zeros(len(sizes), bool)  # whether a row's entries so far are those of the row before
    shared[1:] = True
    for depth in range(int(sizes.max(initial=0))):
        rows = np.flatnonzero(sizes > depth)
        at = starts[rows] + depth
        follows = shared[rows] & (np.diff(rows, prepend=-2) == 1)
        before = np.concatenate([at[:1], at[:-1]])
        follows &= (source[at] == source[before]) & (p[at] == p[before])
        shared[:] = False
        shared[rows] = follows
        nodes = np.flatnonzero(~follows)
        weight = np.add.reduceat(times[rows], nodes)
        node, first = at[nodes], starts[rows[nodes]]
        for ancestor in (first + d for d in range(depth)):
            a, b, a0, b0 = p[ancestor], p[node], p0[ancestor], p0[node]
            out.append((source[ancestor], source[node], weight * (f(a, b) - f(a, b0) - f(a0, b) + f(a0, b0))))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b, value = (np.concatenate(x) for x in zip(*out))
    order = np.lexsort([b, a])
    new = np.flatnonzero((np.diff(a[order], prepend=-1) != 0) | (np.diff(b[order], prepend=-1) != 0))
    return a[order][new], b[order][new], np.add.reduceat(value[order], new)


def _shared_terms(rows: DataFrame) -> DataFrame:
    """``(lang, a, b, value)``: corrections for terms that two sources share, from ``(lang, path, times)``."""

    def walk(batches):
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                part = batch.filter(pa.array(langs.indices.to_numpy() == code))
                path = part.column("path")
                entries = path.flatten()
                ends = np.concatenate([[0], np.cumsum(path.value_lengths().to_numpy())])
                columns = (entries.field(i).to_numpy() for i in range(3))
                a, b, value = tree_corrections(ends, *columns, part.column("times").to_numpy())
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(a), pa.string()), "a": a, "b": b, "value": value})

    ordered = rows.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    found = ordered.mapInArrow(walk, "lang string, a long, b long, value long")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, least_docs: int = 10, top_terms: int = 10, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Compare the sources of each language, and name the terms that set each one apart.

    A language keeps the terms of at least ``least_docs`` of its documents.
    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` the item
    is another source of the language and the value their distance over all kept
    terms.  In part ``term`` it is one of the ``top_terms`` kept terms that the
    source uses more than its language does.  Values are whole numbers, exact at
    any order of the rows.

    Null texts, languages and sources count as empty strings; every row counts as
    a document.  A source without terms still has its pairs, and an empty table
    gives no rows.
    """
    blank = F.lit("")
    docs = docs.select(*(F.coalesce(F.col(c), blank).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = stored(count_terms(docs), "term-counts")
    by_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs"))
    kept_terms = stored(by_lang.where(F.col("n_docs") >= least_docs).drop("n_docs"), "kept-terms")
    kept = stored(counts.drop("n_docs").join(kept_terms, ["lang", "term"]), "kept-counts")

    langs = kept_terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.fillna(0, ["terms", "total_lang", "total"])
    groups = groups.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long"))
    absent = F.when(F.col("terms") > 0, share(F.lit(0), "total", "terms")).otherwise(1)
    groups = stored(groups.withColumn("p0", absent), "sources")

    used = kept.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "terms"))
    used = stored(used.withColumn("q", share("n_lang", "total_lang", "terms")), "shares")

    path = F.sort_array(F.collect_list(F.struct("number", "p", "p0"))).alias("path")
    rows = used.groupBy("lang", "term").agg(path).groupBy("lang", "path").agg(F.count("*").alias("times"))
    shared = _shared_terms(rows.where("size(path) > 1"))
    shared = shared.unionByName(shared.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))

    one = groups.select("lang", "source", "terms", F.col("number").alias("a"), F.col("p0").alias("a0"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"), F.col("p0").alias("b0"))
    pairs = one.join(other, "lang").where("a <> b").withColumn("base", distance("a0", "b0"))
    # Terms of one source, against their absence from the other.
    alone = used.groupBy("lang", F.col("number").alias("a"), F.col("p0").alias("a0"), "p").agg(F.count("*").alias("times"))
    alone = alone.join(other, "lang").where("a <> b")
    alone = alone.groupBy("lang", "a", "b").agg(F.sum(F.col("times") * (distance("p", "b0") - distance("a0", "b0"))).alias("alone"))
    back = alone.select("lang", F.col("a").alias("b"), F.col("b").alias("a"), F.col("alone").alias("back"))
    for part in (shared, alone, back):
        pairs = pairs.join(part, ["lang", "a", "b"], "left")
    value = F.col("terms") * F.col("base") + sum(F.coalesce(c, F.lit(0)) for c in ("value", "alone", "back"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.when(F.col("terms") > 0, value).otherwise(0).alias("value"))

    terms = used.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    top = terms.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(top)
