"""The corpus operators on generated tables and on small odd rows, against brute force."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from admitflow.llm import exact_dedup, mixing, packing, queries, simhash
from admitflow.llm.common import table
from tests.llm import brute

DOCS = "doc_id long, text string, source string, copies int, ids string"
# Made-up rows: nulls, empty texts, repeated rows, ties, white space of all kinds.
ODD = [(1, "a b  c", "s", 1, "x"), (2, "a b\t\nc", "s", 1, "x"), (3, None, None, 1, "x"), (4, "", "t", 1, "x"),
       (5, " ", "t", 1, "x"), (6, "one", "", 1, None), (7, "ONE", "", 1, None), (8, "word " * 30_000, "s", 2, "y"),
       (9, "naïve text 　x", "u", 2, "y"), (10, "a b c", None, 2, "y")]


@pytest.fixture(params=["sf0.001", "odd rows", "empty"])
def docs(request, spark, data_root):
    if request.param == "sf0.001":
        return table(spark, os.path.join(data_root, request.param), "documents")
    return spark.createDataFrame(ODD if request.param == "odd rows" else [], DOCS)


def rows(df):
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]


def test_exact_duplicates(docs):
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in
           exact_dedup.exact_duplicates(docs).collect()}
    want = brute.copies(rows(docs))
    assert got == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({k for k, _, _ in want.values()})


def test_repeated_rows_and_null_ids_keep_one_each(spark):
    docs = spark.createDataFrame([(None, "a"), (7, "a"), (7, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r["text_sha256"], r["keep_id"] or -1) for r in got if r["kept"]) == sorted(
        {(r["text_sha256"], r["keep_id"] or -1) for r in got})
    assert {(r["group_size"], r["keep_id"]) for r in got} == {(3, 7), (2, None)}
    assert exact_dedup.drop_exact_duplicates(docs).count() == 2


def test_golomb_round_trip():
    rng = np.random.default_rng(5)
    for values in ([0], [5], [0, 1, 2], rng.integers(0, 1 << 45, 3000), rng.integers(0, 5000, 3000)):
        values = np.unique(np.asarray(values, np.int64))
        shift, unary, low = exact_dedup.golomb_encode(values)
        assert (exact_dedup.golomb_decode(len(values), shift, unary, low) == values).all()


def test_near_duplicates(docs):
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {doc: brute.simhash(text) for doc, text in rows(docs)}
    roots = brute.components(prints)
    assert got == {doc: (f"{value:016x}", roots[doc]) for doc, value in prints.items()}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(roots.values()))


def test_tiles_keep_every_link_connected(spark, monkeypatch):
    """Dense groups, chains and split slices give the same components as all pairs."""
    monkeypatch.setattr(simhash, "SLICE_ROWS", 300)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2000, 2), dtype=np.uint64)
    values = np.concatenate([centres[rng.integers(0, 3, 1200)] ^ flips[:1200, 0],
                             centres[rng.integers(0, 40, 800)] ^ flips[1200:, 0] ^ flips[1200:, 1]])
    distinct = {int(v) for v in values}
    frame = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in distinct], "fingerprint long")
    links = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in simhash.fingerprint_links(frame).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    root = {v: v for v in distinct}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        root[find(a)] = find(b)
    groups = defaultdict(set)
    for v in distinct:
        groups[find(v)].add(v)
    want = defaultdict(set)
    for v, first in brute.components({v: v for v in distinct}).items():
        want[first].add(v)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_packing_is_an_exact_round_trip(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in packing.pack(docs).collect():
        ids = np.frombuffer(bytes(r["ids"]), "<u4").tolist()
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in rows(docs):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        got = sorted(pieces.pop(doc))
        assert [i for _, ids, _ in got for i in ids] == want
        assert [s for s, _, _ in got] == np.cumsum([0, *[len(i) for _, i, _ in got]])[:-1].tolist()
        assert {n for _, _, n in got} == {len(want)}
    assert not pieces
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *[n for _, n in parts]])[:-1].tolist()
        used = sum(n for _, n in parts)
        assert used == 2048 or used < 2048 and used & (used - 1) == 0


def test_packed_digests(spark, small):
    ids = {(r["doc_id"], r["start"]): zlib.crc32(bytes(r["ids"])) for r in
           packing.pack(table(spark, small, "documents")).collect()}
    got = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in queries.packed_sequences(spark, small).collect()}
    assert got == ids


def test_mix_reaches_its_targets(docs):
    data = docs.select("doc_id", "text", "source").collect()
    size = {r["doc_id"]: len(brute.words(r["text"])) for r in data}
    sources = defaultdict(int)
    for r in data:
        sources[r["source"]] += size[r["doc_id"]]
    want = brute.targets(sources)
    planned = mixing.plan_mix(docs).collect()
    assert sorted(r["doc"]["doc_id"] for r in planned) == sorted(size)
    taken = defaultdict(int)
    for r in planned:
        source = r["doc"]["source"]
        assert (r["size"], r["source_size"]) == (size[r["doc"]["doc_id"]], sources[source])
        assert r["target"] == pytest.approx(want[source], abs=1e-6)
        assert r["taken"] == r["size"] * r["copies"] <= 3 * r["size"]
        assert len(r["positions"]) == r["copies"] and all(0 <= p <= 1 for p in r["positions"])
        taken[source] += r["taken"]
    largest = defaultdict(int)
    for r in planned:
        largest[r["doc"]["source"]] = max(largest[r["doc"]["source"]], r["size"])
    for source, target in want.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1
    order = mixing.mix_documents(docs)
    assert order.columns == docs.columns and order.count() == sum(r["copies"] for r in planned)


def test_schedule_shares_follow_the_integral(spark):
    """A source whose weight falls from 1.5 to 0.5 has supplied 62.5% of its words half way."""
    docs = spark.range(4000).selectExpr("id AS doc_id", "'w' AS text", "'only' AS source")
    early = sum(p <= 0.5 for r in mixing.plan_mix(docs).collect() for p in r["positions"])
    assert early == pytest.approx(2500, abs=2)
