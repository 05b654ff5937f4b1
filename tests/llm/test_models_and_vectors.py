import os

import numpy as np
from pyspark.sql import functions as F

from tests_llm_data import labelled_texts
from tributary.llm.components import connected_components
from tributary.llm.quality import fit_quality, score_quality
from tributary.llm.similar_vectors import similar_vectors
from tributary.llm import toxicity
from tributary.llm.toxicity import fit_toxicity, score_toxicity, without_toxic
from tributary.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(spark, n=400):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 8))
    x[: n // 2] = x[0] + rng.normal(size=(n // 2, 8)) * 0.15
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(x)]
    odd = [(n, None, 0), (n + 1, [0.0] * 8, 0), (n + 2, [float("nan")] * 8, 0), (n + 3, [None] + [1.0] * 7, 0), (n + 4, rows[5][1], None), (n + 5, rows[5][1], rows[5][2])]
    return spark.createDataFrame(rows + odd, SCHEMA), x.astype(np.float32).astype(float), rows


def test_similar_vectors_match_brute_force(spark):
    df, x, rows = vectors(spark)
    x, ids, labels = np.vstack([x, x[5]]), np.array([*range(400), 405]), np.array([*(r[2] for r in rows), rows[5][2]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    component = ids.copy()
    for _ in ids:
        component = np.where(near, component, 10**6).min(1)
    want = {i: (n - 1, c) for i, n, c in zip(ids.tolist(), near.sum(1).tolist(), component.tolist())} | {i: (0, i) for i in range(400, 405)}
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(df).collect()}
    assert got == want and max(n for n, _ in want.values()) > 10


def test_similar_vectors_find_rare_pairs_in_a_crowd(spark):
    rng = np.random.default_rng(5)
    crowd = np.eye(64)[0] + rng.normal(size=(6000, 64)) * 0.05
    rare = np.repeat(np.eye(64)[1:41] + 0.3 * np.eye(64)[0], 2, axis=0) + rng.normal(size=(80, 64)) * 0.005
    x = np.vstack([crowd, rare]).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    want = dict(enumerate(((unit @ unit.T >= 0.98).sum(1) - 1).tolist()))
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(x.tolist())], SCHEMA)
    got = {r.vec_id: r.n_links for r in similar_vectors(df).collect()}
    assert got == want and all(want[i] == 1 for i in range(6000, 6080))


def test_similar_vectors_count_their_own_copies(spark):
    x = np.random.default_rng(6).normal(size=(200, 8)).tolist()
    df = spark.createDataFrame([(i, x[i % 200], 0) for i in range(400)], SCHEMA)
    assert {r.n_links for r in similar_vectors(df, least=1.0).collect()} == {1}


def test_nearest_vectors_match_brute_force(spark):
    df, x, _ = vectors(spark)
    x, ids = np.floor(1024 * np.vstack([x, np.zeros(8), x[5], x[5]])), np.array([*range(400), 401, 404, 405])
    want = set()
    for q in range(0, 400, 100):
        score = x @ x[q]
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:10]
        want |= {(q, k + 1, int(ids[j]), int(score[j])) for k, j in enumerate(order)}
    got = nearest_vectors(df, df.where("vec_id % 100 = 0 and vec_id < 400")).collect()
    assert {tuple(r) for r in got} == want
    assert nearest_vectors(df.limit(0), df).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 7), (-3, 200), (200, 201), (9, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, 100: 0, -3: -3, 200: -3, 201: -3}


def test_classifiers_on_held_out_texts(spark):
    docs, labels = labelled_texts(spark)
    known = labels.where("doc_id % 4 != 2")
    for fit, score, label in ((fit_toxicity, score_toxicity, "toxic"), (fit_quality, score_quality, "quality")):
        rows = score(docs, fit(docs, known)).join(labels, "doc_id").where("doc_id % 4 = 2").collect()
        assert np.mean([(r.score >= 0.5) == r[label] for r in rows]) > 0.95
        blank = score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), fit(docs, known.limit(0))).collect()
        assert len(blank) == 2 and all(0 <= r.score <= 1 for r in blank)
    assert without_toxic(docs, fit_toxicity(docs, known)).count() < docs.count()


def test_every_labelled_text_trains(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TEXTS_PER_PART", 50)  # so that several tasks train
    docs, labels = labelled_texts(spark)
    twice = docs.unionByName(docs.limit(5))
    texts = toxicity._hashed_texts(twice, labels, "doc_id", "text")
    assert sorted(r.id for r in texts.select("id").collect()) == sorted(r.doc_id for r in labels.select("doc_id").collect())
    rows = score_toxicity(docs, fit_toxicity(docs, labels.where("doc_id % 4 != 2"))).join(labels, "doc_id").where("doc_id % 4 = 2").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in rows]) > 0.95


def test_training_takes_little_room(spark):
    docs, labels = labelled_texts(spark)
    some = labels.where("doc_id % 3 = 0").withColumn("doc_id", F.col("doc_id").cast("int"))  # another type than the documents have
    stored = toxicity._hashed_texts(docs, some, "doc_id", "text").join(docs.withColumnRenamed("doc_id", "id"), "id")
    got = stored.selectExpr("count(*) n", "sum(length(words)) room", "sum(size(split(text, ' '))) words").first()
    assert got.n == 200 and got.room < 6 * got.words
    held = set(os.listdir(spark.sparkContext._temp_dir))
    fit_toxicity(docs, labels)
    assert set(os.listdir(spark.sparkContext._temp_dir)) <= held  # no round's model stays with Spark's driver
