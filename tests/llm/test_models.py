"""Models trained on the corpus: definitions by brute force, and held-out accuracy."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from admitflow.llm import language_model, quality, queries, toxicity, vector_search
from admitflow.llm.common import table
from tests.llm import brute


def test_language_model_counts_and_held_out_texts(spark, small):
    docs = {r["doc_id"]: brute.words((r["text"] or "").translate(brute.LOWER)) + ["<end>"]
            for r in table(spark, small, "documents").collect()}
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in docs}
    counts = Counter(w for d, words in docs.items() if not held[d] for w in words)
    total, types = sum(counts.values()), len(counts)
    rows = queries.text_probabilities(spark, small).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    for r in rows:
        words = docs[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held[r["doc_id"]], len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words))
    unseen = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_language_model_on_odd_rows(spark):
    rows = [(1, "a b a"), (2, None), (None, ""), (2, None), (3, "word " * 70_000), (4, "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.score_texts(docs, F.col("doc_id") == 4).collect()
    assert sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"]) for r in got) == [
        (-1, 1, 1), (1, 4, 4), (2, 1, 1), (2, 1, 1), (3, 70_001, 70_001), (4, 2, 1)]
    assert all(r["score"] < 0 for r in got)
    assert language_model.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_predictions_sum_to_one():
    """Every restaurant's probabilities over the known words and one unseen type sum to one."""
    rng = np.random.default_rng(1)
    words, contexts = 40, 300
    places, counts = np.tile(np.arange(contexts), words), rng.integers(0, 60, words * contexts)
    seating = language_model.Seating(np.full(words, contexts), places, counts, np.arange(contexts))
    for _ in range(3):
        customers, tables = (np.bincount(places, x).astype(np.int64) for x in (seating.counts, seating.tables))
        root = int(seating.root_customers().sum()), int(seating.root_tables.sum())
        seating.sweep(customers, tables, root, words + 1, 1, rng)
        new = 1 / (words + 1)
        for name, all_customers, all_tables in (("root", *root), ("context", customers, tables)):
            new = new * (1 + language_model.DISCOUNT[name] * all_tables) / (1 + all_customers)
        assert np.bincount(places, seating.average) + new == pytest.approx(np.ones(contexts))


def test_every_previous_word_has_its_own_restaurant(spark):
    """Of 3,000 made-up words, each is always followed by the same one: the word before tells the next."""
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(f"a{n} b{n}" for n in rng.integers(0, 3000, 500))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.score_texts(docs, F.col("doc_id") < 20).where("held_out").collect()
    # The first word of a pair is one of 3,000 (3.5 digits), the second is nearly certain.
    assert len(got) == 20 and all(r["score"] / 500 > -4.0 for r in got)


def _accuracy(rows, labels, name):
    known = {r["doc_id"]: r[name] for r in labels.collect()}
    judged = [(r["predicted"], known[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in known]
    hits = {side: [p == side for p, y in judged if y == side] for side in (0, 1)}
    return [sum(h) / len(h) for h in hits.values()]


def test_held_out_toxicity(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    clean, toxic = _accuracy(queries.toxicity_scores(spark, root).collect(), table(spark, root, "labels"), "toxic")
    assert clean > 0.98 and toxic > 0.8


def test_held_out_quality(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    low, high = _accuracy(queries.quality_scores(spark, root).collect(), table(spark, root, "labels"), "quality")
    assert low > 0.8 and high > 0.95


def test_scores_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (2, "x " * 50_000), (None, "idiot! IDIOT")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, toxic int, quality int")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()
    assert [r["toxicity"] > 0.3 for r in scored] == [False, False, False, True]
    rated = quality.score_quality(docs, quality.train(docs, labels)).collect()
    assert all(0 <= r["quality"] <= 1 for r in rated) and len(rated) == 4


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = vector_search.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def _nearest(rows, query, k=10):
    mine = rows[query]
    others = [(float(np.sqrt(((v - mine) ** 2).sum())), i) for i, v in rows.items() if i != query and len(v) == len(mine)]
    return sorted(others)[:k]


def test_vector_search_recall(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    rows = {r["vec_id"]: np.array(r["embedding"], float) for r in table(spark, root, "embeddings").collect()}
    got = {(r["query_id"], r["vec_id"]): r["score"] for r in queries.nearest_vectors(spark, root).collect()}
    want = {(q, i): d for q in rows if q % 100 == 0 for d, i in _nearest(rows, q)}
    found = want.keys() & got.keys()
    assert len(got) == len(want) and len(found) >= 0.9 * len(want)
    assert all(got[pair] == pytest.approx(want[pair], abs=1e-12) for pair in found)


def test_vector_search_skips_most_clustered_vectors(spark, monkeypatch):
    """On clusters, narrow windows find the neighbours; each query meets few of the vectors."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(300, 16))
    made = (centres[rng.integers(300, size=24_000)] + 0.05 * rng.normal(size=(24_000, 16))).astype(np.float32)
    frame = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(made)), "embedding": list(made)}))
    reaches = []
    measured = vector_search.window_reach
    monkeypatch.setattr(vector_search, "window_reach", lambda *a: reaches.append(measured(*a)) or reaches[-1])
    got = vector_search.nearest_neighbours(frame, F.col("vec_id") % 100 == 0, range_rows=200).collect()
    rows = made.astype(float)
    want = {(q, i) for q in range(0, len(rows), 100)
            for i in np.argsort(((rows - rows[q]) ** 2).sum(axis=1), kind="stable")[1:11]}
    assert len(want & {(r["query_id"], r["vec_id"]) for r in got}) >= 0.9 * len(want)
    assert vector_search.CURVES * (2 * reaches[0] + 1) <= 0.5 * len(made) / 200


def test_vector_search_on_odd_rows(spark):
    nan = float("nan")
    rows = [(i, [1.0, 2.0]) for i in range(30)] + [(100, [1.0, 2.5]), (100, [1.0, 2.5]), (101, None), (102, [0.0, 0.0]),
                                                   (103, [nan, 1.0]), (104, [None, 1.0]), (105, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest_neighbours(frame, F.col("vec_id").isin(0, 5, 100, 102, 105), k=3).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got) == [
        (0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, 0.0), (5, 1, 0, 0.0), (5, 2, 1, 0.0), (5, 3, 2, 0.0),
        (100, 1, 0, 0.5), (100, 2, 1, 0.5), (100, 3, 2, 0.5)]
    assert vector_search.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0
