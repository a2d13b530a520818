"""Term fingerprints, lexical search and spelling variants, against brute force and SQL."""

import os
import random
from collections import Counter

import duckdb
import pytest
import xxhash
from pyspark.sql import functions as F

from admitflow.llm import lexical_search, spelling
from admitflow.llm import term_fingerprints as tf
from admitflow.llm.common import table
from admitflow.llm.lexical_search_sql import BEST_DOCUMENTS

# Made-up rows: nulls, empty texts, repeated rows, one repeated word, a very long text.
TEXTS = [(1, "one Two  three\tfour"), (2, "one two three four"), (3, None), (3, ""), (4, " \n"), (5, "solo"),
         (6, "run " * 40_000), (7, "one two three five"), (8, "naïve ÄÖ texts 一二"), (8, "naïve ÄÖ texts 一二"), (None, "x y")]


def fingerprint(text):
    words = (text or "").lower().split()
    pairs = [" ".join(words[i:i + 2]) for i in range(len(words))]
    weights = Counter(t for i in range(0, len(pairs), 16) for t in set(pairs[i:i + 16]))
    bits = [0] * 128
    for term, weight in weights.items():
        first = xxhash.xxh64_intdigest(term, 42)
        for half in range(2):
            seed = xxhash.xxh64_intdigest(first.to_bytes(8, "little"), 42)
            hashed = xxhash.xxh64_intdigest(half.to_bytes(4, "little"), seed)
            for i in range(64):
                bits[64 * half + i] += weight if hashed >> i & 1 else -weight
    return "".join(f"{sum(1 << i for i in range(64) if half[i] > 0):016x}" for half in (bits[:64], bits[64:]))


def test_fingerprints_match_signed_votes(spark):
    texts = spark.createDataFrame([(i, t, "kept") for i, t in TEXTS], "doc_id long, text string, `a.b` string")
    got = tf.fingerprint_texts(texts)
    assert got.columns == ["doc_id", "a.b", "fingerprint"]
    rows = got.select("doc_id", "`a.b`", tf.as_hex("fingerprint")).collect()
    assert Counter(map(tuple, rows)) == Counter((i, "kept", fingerprint(t)) for i, t in TEXTS)
    assert tf.fingerprint_texts(texts.limit(0)).count() == 0


def test_radius_search_misses_no_fingerprint(spark):
    random.seed(3)
    centres = [random.getrandbits(128) for _ in range(20)] + [0, (1 << 128) - 1]
    known = [c ^ sum(1 << b for b in random.sample(range(128), random.randrange(8))) for c in centres for _ in range(12)]

    def frame(prints):
        signed = [[(p >> s & (1 << 64) - 1) - (p >> s + 63 & 1) * (1 << 64) for s in (0, 64)] for p in prints]
        return spark.createDataFrame([(s,) for s in signed], "fingerprint array<long>")

    for radius in (0, 4):
        got = tf.within_radius(frame(centres + centres[:3]), frame(known + known[:9]), radius).collect()
        want = {(c, k, (c ^ k).bit_count()) for c in centres for k in known if (c ^ k).bit_count() <= radius}
        whole = lambda halves: sum((h % (1 << 64)) << 64 * i for i, h in enumerate(halves))
        assert sorted((whole(r[0]), whole(r[1]), r[2]) for r in got) == sorted(want)


def test_likeness_of_equal_and_opposite_prints(spark):
    row = spark.range(1).select(F.array(F.lit(5).cast("long"), F.lit(-1).cast("long")).alias("a"),
                                F.array(F.lit(-6).cast("long"), F.lit(0).cast("long")).alias("b"))
    assert tuple(row.select(tf.likeness("a", "a"), tf.likeness("a", "b")).first()) == (1.0, 0.0)


def searched(docs, items):
    return sorted(map(tuple, lexical_search.best_documents(docs, items).collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_best_documents_match_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS FROM '{root}/{name}.parquet'")
    want = sorted(con.execute(BEST_DOCUMENTS).fetchall(), key=str)
    assert searched(table(spark, root, "documents"), table(spark, root, "benchmark")) == want


def test_items_in_several_batches_and_odd_rows(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, i) for i, t in TEXTS], "doc_id long, text string, item_id long")
    asked = [("a", "one TWO"), ("a", "one TWO"), ("b", None), ("c", "-- ,"), ("d", "solo run run"), (None, "ÄÖ"), ("e", "four"),
             ("e", "five")]
    # More distinct terms than a 64-bit mask holds.
    asked.append(("f", " ".join(f"w{i}" for i in range(90)) + " three"))
    items = spark.createDataFrame(asked, "item_id string, text string")
    once = searched(docs, items)
    assert {(i, d) for i, _, d, _ in once} == {("a", 1), ("a", 2), ("a", 7), ("d", 5), ("d", 6), ("e", 1), ("e", 2), ("e", 7),
                                               ("f", 1), ("f", 2), ("f", 7), (None, 8)}
    monkeypatch.setattr(lexical_search, "BATCH_CHARACTERS", 40)
    assert searched(docs, items) == once
    assert searched(docs.limit(0), items) == searched(docs, items.limit(0)) == []


def word_forms(counts):
    """word -> (form, root, n, near words, the form's n), comparing every pair."""
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    around = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    found = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        found[w] = (form.get(w), root, counts[w], len(around[w]), counts.get(form.get(w)))
    return found


def test_word_forms_match_comparing_all_pairs(spark):
    random.seed(5)
    counts = {}
    for size in (2, 25, 300, 4000):
        for _ in range(60):
            counts["".join(random.choices("abé", k=random.choice((7, 7, 8, 9))))] = size
    counts |= {"x" * 3000: 2, "x" * 3001: 30, "aaaaaaa": 2, "once-only": 1, "shorty": 50}
    rows = spark.createDataFrame(list(counts.items()) + [(None, 5)], "word string, n int")
    words = rows.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("form"))
    got = {r["word"]: tuple(r)[1:] for r in spelling.word_forms(words).collect()}
    assert got == word_forms({w: n for w, n in counts.items() if n >= 2 and len(w) >= 7})
    assert spelling.word_forms(words.limit(0)).count() == 0


def test_signatures_and_roots_are_never_broadcast(spark):
    # Made-up words, few enough for Spark to broadcast them if it were left to choose.
    words = spark.range(2000).select(F.concat(F.lit("wording"), F.col("id") % 50).alias("word"))
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    for found in (spelling.near_words(counted), spelling.near_words(spark.range(9).selectExpr("string(id) word", "id n")),
                  spelling.word_forms(words)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
