"""Quality rules for whole texts: counted faults, and likeness to trusted documents.

Fixed rules reject texts that are too short or repeat themselves.  The others
are judged by their words and word pairs.  Each falls into a bucket by its hash,
and a bucket weighs the log of its share among trusted documents over its share
in the whole corpus.  A text's score is its mean weight.  Everything is built
from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.stored import stored

WINDOW = 5
# Weights are whole millionths, so that sums are the same in any order.
UNIT = 1_000_000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def later(values: Column, k: int) -> Column:
    """The array without its first ``k`` elements."""
    return F.slice(values, F.lit(k + 1), F.greatest(F.size(values) - k, F.lit(0)))


def repeated_words(pairs: Column) -> Column:
    """How many words lie in a window of five that the text holds twice or more.

    ``pairs`` holds a 64-bit hash of every two neighbouring words; three of them
    cover a window, and windows are compared by the hash of the three.
    """

    def covered(places: Column) -> Column:
        steps = F.zip_with(places, later(places, 1), lambda p, q: F.least(F.lit(WINDOW), F.coalesce(q - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda n, step: n + step)

    def alike(order: Column, key: Callable[[Column], Column], place: Callable[[Column], Column]) -> Column:
        """The places of the elements whose key equals a neighbour's."""
        pairs = F.zip_with(order, later(order, 1), lambda a, b: F.when(key(a) == key(b), F.array(place(a), place(b))))
        return F.array_distinct(F.flatten(F.array_compact(pairs)))

    def places(windows: Column) -> Column:
        # Numbers sort fastest, so half of each hash and the place in one number find
        # the repeats.  Only where two hashes share that half are the found ones sorted in full.
        half = F.transform(windows, lambda h, i: h.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(i.cast("long")))
        low = F.lit((1 << 32) - 1)

        def checked(found: Column) -> Column:
            hashes = F.transform(found, lambda i: F.get(windows, i))
            halves = F.transform(found, lambda i: F.shiftright(F.get(windows, i), 32))
            full = F.sort_array(F.transform(found, lambda i: F.struct(F.get(windows, i).alias("h"), i.alias("i"))))
            exact = F.size(F.array_distinct(hashes)) == F.size(F.array_distinct(halves))
            return F.when(exact, found).otherwise(bound(full, lambda x: alike(x, lambda w: w["h"], lambda w: w["i"])))

        found = bound(F.sort_array(half), lambda x: alike(x, lambda w: F.shiftright(w, 32), lambda w: w.bitwiseAND(low).cast("int")))
        return F.sort_array(bound(found, checked))

    def count(windows: Column) -> Column:
        once = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(once, F.lit(0).cast("long")).otherwise(bound(places(windows), covered))

    starts = F.slice(pairs, F.lit(1), F.greatest(F.size(pairs) - WINDOW + 2, F.lit(0)))
    return bound(F.transform(starts, lambda h, i: F.xxhash64(h, F.get(pairs, i + 2), F.get(pairs, i + 3))), count)


def _measures(text: Column, buckets: int) -> Column:
    """The counts of a text, and the bucket of each of its words and word pairs."""

    def from_words(words: Column) -> Column:
        return bound(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: from_hashes(words, hashes))

    def from_hashes(words: Column, hashes: Column) -> Column:
        def from_pairs(pairs: Column) -> Column:
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                repeated_words(pairs).alias("n_repeat_words"),
                F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(buckets)).cast("int")).alias("buckets"),
            )

        firsts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0)))
        return bound(F.transform(firsts, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1))), from_pairs)

    return F.transform(F.array(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), from_words)


def bucket_count(documents: int) -> int:
    """The number of buckets for a corpus: a power of two that grows with the cube root of its size."""
    return 1 << max(12, round(512 * documents ** (1 / 3)).bit_length())


def _spread_sample(ids: DataFrame, most: int) -> DataFrame:
    """All distinct ids, or about ``most`` of them where there are more, chosen by their hashes."""
    ids = stored(ids.where("id is not null").distinct(), "trusted-ids")
    share = most / max(most, ids.count())
    return ids.where(F.shiftrightunsigned(F.xxhash64("id"), 33) < int(share * (1 << 31)))


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    least_score: float = -0.15,
    reserve: float = 0.01,
    prior: float = 30,
    most_trusted: int = 500_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the faults of every text, and keep those that read like trusted documents.

    ``trusted`` names the documents of the target corpus in a column ``id_col``;
    the raw corpus is all of ``docs``.  Beyond ``most_trusted`` of them, about so
    many are used, so that their ids fit every task.  A word or pair weighs the log of its share
    in the target over its share in the raw corpus, with the part ``reserve`` of
    the target's share taken from the raw one, and ``prior`` occurrences of each
    bucket spread as usual.  Returns the id column, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 10 words, or over a fifth of them in repeated windows
    of five), ``kept`` and ``score``, the mean weight.  A text is kept when no
    fixed rule fails and its score is at least ``least_score``.

    Null and empty texts have no words, score 0 and fail.  Every input row is
    judged by itself, also with a null or repeated id; a null id is never trusted.
    Without trusted documents every score is 0.  An empty table gives no rows.
    """
    buckets = bucket_count(docs.count())
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    plain = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        F.inline(_measures(text, buckets)),
    )
    measured = stored(plain, "measured-texts")

    targets = F.broadcast(_spread_sample(trusted.select(F.col(id_col).alias("id")), most_trusted).withColumn("trusted", F.lit(1)))
    seen = measured.join(targets, "id", "left").select("trusted", F.explode("buckets").alias("bucket"))
    counts = stored(seen.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target")), "bucket-counts")
    totals = counts.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).first()
    usual = (totals["target"] or 0) / max(1, totals["raw"] or 0)
    ratio = (F.col("target") + prior * usual) / (F.col("raw") + prior) / (usual or 1)
    weight = F.log((1 - reserve) * ratio + reserve) if totals["target"] else F.lit(0.0)
    # One small row per bucket, so this side can be broadcast.
    weights = F.broadcast(counts.select("bucket", F.round(weight * UNIT).cast("long").alias("weight")))
    scores = measured.select("row", F.explode("buckets").alias("bucket")).join(weights, "bucket")
    scores = scores.groupBy("row").agg((F.sum("weight") / F.count("*") / UNIT).alias("score"))

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measured.drop("buckets").join(scores, "row", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("score") >= least_score)).alias("kept"), "score",
    )
