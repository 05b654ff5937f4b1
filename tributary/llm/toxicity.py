"""A convolutional text classifier over hashed words, trained with numpy.

Each word has two places in an embedding table.  Filters over one, two and
three words slide over a whole text, the largest response of each filter is
kept, and a logistic layer turns these into a score.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.groups import small_batches
from tributary.llm.words import hash_words, plain_texts, split_words
from tributary.session import reliable_checkpoint

PLACE_BITS, WIDTH, FILTERS, SPANS = 18, 8, 8, (1, 2, 3)
ROWS = 1 << PLACE_BITS
PLACE_BYTES = 5  # that hold both places of a word
TEXTS_PER_PART = 5000  # that are stored together; fewer texts are trained by one task
BLOCKS = 64  # of table rows, averaged apart
ID_BITS = 1 << 25  # that mark labelled ids by their hashes
# Frequent words that tell the language of a text.
COMMON_WORDS = {
    "en": ("the", "and", "of", "to", "that"),
    "de": ("der", "die", "und", "das", "ein"),
    "fr": ("les", "et", "des", "une", "dans"),
    "es": ("el", "los", "del", "que", "y"),
}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def places_of(words: pa.DictionaryArray) -> np.ndarray:
    """Both places of every word in the embedding table, as one number."""
    hashes, last = hash_words(words), np.uint64(ROWS - 1)
    return hashes & last | (hashes >> np.uint64(24) & last) << np.uint64(PLACE_BITS)


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, places)`` of the words of each text in lower case, without marks around them."""
    plain = pc.replace_substring_regex(pc.utf8_lower(plain_texts(texts)), r"[^\pL\t-\r ']+", " ")
    offsets, words = split_words(plain)
    return offsets, places_of(words)


@dataclass
class TextConvolution:
    """The classifier's weights and its threshold for each language (``""``: any other)."""

    table: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    thresholds: dict[str, float] = field(default_factory=lambda: {"": 0.5})
    seen: list[np.ndarray] | None = None  # while training: sums of squared gradients

    def weights(self) -> list[np.ndarray]:
        """What all texts share: the filters and the logistic layer."""
        return [self.out, self.bias, *self.filters]

    @classmethod
    def fresh(cls, seed: int) -> TextConvolution:
        rng = np.random.default_rng(seed)
        filters = [rng.normal(0, 0.5, (k, WIDTH, FILTERS)) for k in SPANS]
        n = FILTERS * len(SPANS)
        return cls(np.zeros((ROWS, WIDTH), np.float32), filters, np.zeros(n), np.abs(rng.normal(0, 0.5, n)), -1.0)

    def _rows(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (places & np.uint64(ROWS - 1)).astype(np.int64), (places >> np.uint64(PLACE_BITS)).astype(np.int64)

    def features(self, offsets: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each text and the word where it starts (-1: none above 0)."""
        n = len(offsets) - 1
        best, where = np.zeros((n, FILTERS * len(SPANS)), np.float32), np.full((n, FILTERS * len(SPANS)), -1)
        one, two = self._rows(places)
        words = self.table[one] + self.table[two]
        for i, k in enumerate(SPANS):
            some = np.flatnonzero(np.diff(offsets) >= k)
            if not len(some):
                continue
            m = len(words) - k + 1
            got = sum(words[j : j + m] @ self.filters[i][j].astype(np.float32) for j in range(k))
            got += self.bias[i * FILTERS : (i + 1) * FILTERS].astype(np.float32)
            inside = np.ones(m, bool)  # runs that cross into the next text are left out
            for j in range(1, k):
                ends = offsets[1:-1] - j
                inside[ends[(ends >= 0) & (ends < m)]] = False
            got[~inside] = -1
            top = np.maximum.reduceat(got, offsets[some], axis=0)
            hit = np.repeat(top, np.diff(np.append(offsets[some], m)), axis=0) == got[offsets[some[0]] :]
            at = np.where(hit, np.arange(offsets[some[0]], m)[:, None], m)
            at = np.minimum.reduceat(at, offsets[some] - offsets[some[0]], axis=0)
            cols = slice(i * FILTERS, (i + 1) * FILTERS)
            best[some, cols] = np.maximum(top, 0)
            where[some, cols] = np.where(top > 0, at, -1)
        return best, where

    def raw_scores(self, offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The logistic layer's sum for each text, some hundred texts at a time."""
        out, at = [np.zeros(0)], 0
        while at < len(offsets) - 1:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + 50_000, "right")) - 1)
            best, _ = self.features(offsets[at : to + 1] - offsets[at], places[offsets[at] : offsets[to]])
            out.append(best @ self.out + self.out_bias)
            at = to
        return np.concatenate(out)

    def languages(self, offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The language whose frequent words each text has most of, or ``""``."""
        counts = [np.zeros(len(offsets) - 1)]
        for words in COMMON_WORDS.values():
            known = places_of(pa.array(words).dictionary_encode())
            counts.append(np.diff(np.concatenate([[0], np.cumsum(np.isin(places, known))])[offsets]))
        return np.array(["", *COMMON_WORDS])[np.argmax(counts, axis=0)]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; 0.5 stands for the threshold of the text's own language."""
        offsets, places = word_places(texts)
        limits = np.array([self.thresholds.get(x, self.thresholds[""]) for x in self.languages(offsets, places)])
        return _sigmoid(self.raw_scores(offsets, places) - np.log(limits / (1 - limits)))

    def train(self, offsets: np.ndarray, places: np.ndarray, labels: np.ndarray, balance: np.ndarray, seed: int = 0, rate: float = 0.2) -> None:
        """Stochastic gradient steps (Adagrad) on the logistic loss, once over the texts; ``balance`` weighs the classes."""
        if self.seen is None:
            self.seen = [*(np.full_like(x, 1e-2, dtype=np.float64) for x in self.weights()), np.full(ROWS, 1e-2)]
        rng, seen, table_seen = np.random.default_rng(seed), self.seen[:-1], self.seen[-1]
        weight = balance[labels]
        noise = np.random.default_rng(0).normal(0, 0.05, (1024, WIDTH)).astype(np.float32)
        fresh = self.table[(p := np.unique(np.concatenate(self._rows(places))))].any(axis=1)
        self.table[p[~fresh]] = noise[p[~fresh] % 1024]

        def step(value, total, grad):
            total += grad**2
            value -= rate * grad / np.sqrt(total)

        for docs in np.array_split(rng.permutation(len(labels)), -(-len(labels) // 32)):
            o = np.concatenate([[0], np.cumsum(np.diff(offsets)[docs])])
            h = np.concatenate([places[offsets[d] : offsets[d + 1]] for d in docs])
            best, where = self.features(o, h)
            error = (_sigmoid(best @ self.out + self.out_bias) - labels[docs]) * weight[docs] / len(docs)
            back = error[:, None] * self.out  # of each response
            filters = [f.copy() for f in self.filters]
            one, two = self._rows(h)
            step(self.out, seen[0], error @ best + 1e-4 * self.out)
            step(self.bias, seen[1], np.where(where >= 0, back, 0).sum(0))
            self.out_bias -= rate * error.sum()
            touched, grads = [], []
            for i, k in enumerate(SPANS):
                d, f = np.nonzero(where[:, i * FILTERS : (i + 1) * FILTERS] >= 0)
                at, g = where[d, i * FILTERS + f], back[d, i * FILTERS + f]
                total = np.zeros_like(self.filters[i])
                for j in range(k):
                    word = self.table[one[at + j]] + self.table[two[at + j]]
                    np.add.at(total[j].T, f, g[:, None] * word)
                    for rows in (one, two):
                        touched.append(rows[at + j])
                        grads.append(g[:, None] * filters[i][j].T[f])
                step(self.filters[i], seen[2 + i], total)
            if touched and len(rows := np.concatenate(touched)):
                rows, index = np.unique(rows, return_inverse=True)
                total = np.zeros((len(rows), WIDTH))
                np.add.at(total, index, np.concatenate(grads))
                table_seen[rows] += (total**2).sum(1)
                self.table[rows] -= (rate * total / np.sqrt(table_seen[rows])[:, None]).astype(np.float32)

    def calibrate(self, counts: pd.DataFrame, least: int = 50) -> None:
        """Set each language's threshold to the middle of the range with the fewest errors; too few texts share one.

        ``counts`` tells how many texts of each ``language`` and ``label`` have the sum ``raw``.
        """
        for name in ["", *COMMON_WORDS]:
            own = counts[counts["language"] == name] if name else counts
            by_raw = own.pivot_table(index="raw", columns="label", values="n", aggfunc="sum", fill_value=0).reindex(columns=[0, 1], fill_value=0)
            x, clean, toxic = by_raw.index.to_numpy(float), by_raw[0].to_numpy(), by_raw[1].to_numpy()
            if len(x) and (not name or (own["n"].sum() >= least and clean.any() and toxic.any())):
                errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
                cuts = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
                good = cuts[errors == errors.min()]
                self.thresholds[name] = float(_sigmoid(np.clip((good[0] + good[-1]) / 2, -6, 6)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``per_class`` labelled texts of each class, chosen by a hash of their id."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null").distinct()
    some = [known.where(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(per_class) for y in (0, 1)]
    # The bound holds for this side, so it can be broadcast.
    return docs.withColumnRenamed(id_col, "id").join(F.broadcast(some[0].unionByName(some[1])), "id").dropDuplicates(["id"])


def _labelled_ids(known: DataFrame) -> np.ndarray:
    """A table of bits, of a fixed size, where the hash of every labelled id marks one."""
    bit = F.xxhash64("id").bitwiseAND(ID_BITS - 1) + 1  # Spark counts them from 1
    marked = known.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros((ID_BITS >> 15, 1 << 12), np.uint8)
    for row in marked.collect():
        table[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _hashed_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every labelled text once, as ``id, place, label, words``: stored, in an order that a hash of the id gives.

    Texts are hashed where they lie.  Only those whose ids may have a label are moved, once, to their labels.
    """
    id_type = docs.schema[id_col].dataType
    known = labels.select(F.col(id_col).try_cast(id_type).alias("id"), F.col("toxic").cast("int").alias("label")).where("id is not null and label in (0, 1)")
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    marked = docs.sparkSession.sparkContext.broadcast(_labelled_ids(known))

    def hashed(batches):
        def some():
            for batch in batches:
                bit = batch.column(1).to_numpy() & (ID_BITS - 1)
                yield batch.filter(pa.array((marked.value[bit >> 3] >> (bit & 7) & 1).astype(bool)))

        for batch in small_batches(some(), 2):
            offsets, places = word_places(batch.column(2))
            data = places.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PLACE_BYTES].tobytes()
            ends = (offsets * PLACE_BYTES).astype(np.int32)
            words = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], words], names=["id", "place", "words"])

    def once(batches):
        last = None
        for batch in batches:
            ids = batch.column(0).to_pylist()
            yield batch.filter(pa.array([x != y for x, y in zip(ids, [last, *ids])], pa.bool_()))
            last = ids[-1] if ids else last

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("place"), F.col(text_col).alias("text")).where("id is not null")
    words = texts.mapInArrow(hashed, f"id {id_type.simpleString()}, place long, words binary")
    parts = max(1, known.count() // TEXTS_PER_PART)
    both = words.repartition(parts, "id").join(known.repartition(parts, "id"), "id").select("id", "place", "label", "words")
    stored = reliable_checkpoint(both.sortWithinPartitions("place", "id", "words").mapInArrow(once, both.schema))
    marked.destroy()
    return stored


def _batches_of_texts(batches):
    """``(offsets, places, labels)`` of some megabytes of texts at a time."""
    for batch in small_batches(batches, "words"):
        if batch.num_rows:
            texts = [np.frombuffer(x.as_buffer(), np.uint8) for x in batch.column("words")]
            offsets = np.cumsum([0, *map(len, texts)]) // PLACE_BYTES
            places = np.zeros((offsets[-1], 8), np.uint8)
            places[:, :PLACE_BYTES] = np.concatenate(texts).reshape(-1, PLACE_BYTES)
            yield offsets, places.view("<u8").ravel(), batch.column("label").to_numpy().astype(np.int64)


def _train_once(texts: DataFrame, model: TextConvolution, tasks: int, balance: np.ndarray, seed: int) -> None:
    """Train ``model`` once over all texts: each task trains a copy on its own, and the copies are averaged.

    Filters count by the task's texts, and each row of the table by its gradients there,
    so that a word which few tasks have is learned as fast as others.
    """
    sent = texts.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    def train(batches):
        own, n = pickle.loads(pickle.dumps(sent.value)), 0
        before = own.seen[-1].copy() if own.seen else np.full(ROWS, 1e-2)
        for offsets, places, labels in _batches_of_texts(batches):
            own.train(offsets, places, labels, balance, seed)
            n += len(labels)
        if n:
            gained = own.seen[-1] - before
            shared = np.concatenate([np.ravel(x) for x in (*own.weights(), [own.out_bias], *own.seen[:-1])])
            rows = np.column_stack([own.table * gained[:, None], gained]).astype(np.float32)
            values = [np.append(shared * n, n).tobytes(), *(x.tobytes() for x in np.split(rows, BLOCKS))]
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS + 1), pa.int32()), pa.array(values, pa.binary())], names=["block", "total"])

    def average(frame: pd.DataFrame) -> pd.DataFrame:
        block = int(frame["block"].iloc[0])
        kind = np.float32 if block else np.float64
        total = sum(np.frombuffer(x, kind).astype(np.float64) for x in frame["total"])
        total = total.reshape(-1, WIDTH + 1) if block else total[None]
        count = total[:, -1]
        mean = (total[:, :-1] / np.where(count > 0, count, 1)[:, None]).astype(kind)
        return pd.DataFrame({"block": [block], "mean": [mean.tobytes()], "count": [count.tobytes()]})

    copies = texts.coalesce(tasks).mapInArrow(train, "block int, total binary")
    averages = copies.groupBy("block").applyInPandas(average, "block int, mean binary, count binary").collect()
    sent.destroy()
    if averages and not model.seen:
        model.seen = [np.full(ROWS, 1e-2)]
    for block, mean, count in averages:
        if block:
            rows, count = slice((block - 1) * ROWS // BLOCKS, block * ROWS // BLOCKS), np.frombuffer(count)
            model.table[rows][count > 0] = np.frombuffer(mean, np.float32).reshape(-1, WIDTH)[count > 0]
            model.seen[-1][rows] += count
        else:
            shapes = [x.shape for x in model.weights()]
            parts = np.split(np.frombuffer(mean).copy(), np.cumsum([*(int(np.prod(x)) for x in shapes), 1, *(int(np.prod(x)) for x in shapes)])[:-1])
            (model.out, model.bias, *model.filters), model.out_bias = [x.reshape(y) for x, y in zip(parts, shapes)], float(parts[len(shapes)][0])
            model.seen = [*(x.reshape(y) for x, y in zip(parts[len(shapes) + 1 :], shapes)), model.seen[-1]]


def fit_toxicity(docs: DataFrame, labels: DataFrame, rounds: int = 6, id_col: str = "doc_id", text_col: str = "text") -> TextConvolution:
    """Train on all labelled texts, ``rounds`` times over.

    ``labels`` holds ids and ``toxic`` (0 or 1; other values are left out).  A
    fifth of the texts set the thresholds and the rest the weights.  Without any
    label the model scores every text alike.  Texts are hashed where they lie and
    stored under the checkpoint folder.  All cores train at once, each on its share
    of the texts; only models and counts, of a fixed size, come to the driver.
    """
    texts, model = _hashed_texts(docs, labels, id_col, text_col), TextConvolution.fresh(seed=7)
    fifth = F.pmod("place", F.lit(5)) == 0
    sizes = {r["label"]: r["count"] for r in texts.where(~fifth).groupBy("label").count().collect()}
    balance = sum(sizes.values()) * 0.5 / np.array([max(1, sizes.get(y, 0)) for y in (0, 1)])
    tasks = max(1, min(docs.sparkSession.sparkContext.defaultParallelism, sum(sizes.values()) // TEXTS_PER_PART))
    for i in range(rounds if sizes else 0):
        _train_once(texts.where(~fifth), model, tasks, balance, seed=i)
    model.seen = None
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def sums(batches):
        for offsets, places, labels in _batches_of_texts(batches):
            raw = np.round(np.clip(sent.value.raw_scores(offsets, places), -30, 30), 3)
            yield pa.RecordBatch.from_arrays([pa.array(sent.value.languages(offsets, places)), pa.array(raw), pa.array(labels)], names=["language", "raw", "label"])

    scored = texts.where(fifth).mapInArrow(sums, "language string, raw double, label long")
    model.calibrate(scored.groupBy("language", "raw", "label").agg(F.count("*").alias("n")).toPandas())
    sent.destroy()
    return model


def score_toxicity(docs: DataFrame, model: TextConvolution, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for each row; at 0.5 and above a text counts as toxic.

    Whole texts are scored.  Null and empty texts get the score of a text without
    any known word; repeated rows are scored one by one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    def score(batches):
        for batch in small_batches(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sent.value.scores(batch.column(1)))], names=[id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(score, f"{id_col} {docs.schema[id_col].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: TextConvolution, text_col: str = "text") -> DataFrame:
    """The rows whose texts score below 0.5, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    def clean(batches):
        for batch in small_batches(batches, text_col):
            yield batch.filter(pa.array(sent.value.scores(batch.column(text_col)) < 0.5))

    return docs.mapInArrow(clean, docs.schema)
