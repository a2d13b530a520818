"""Ranked lexical search for a set of query items over all documents.

A task holds a block of documents as bitmaps, one for each query term. The
bitmaps of an item's terms give every document a mask of matched terms, and
documents with equal masks form a group. No document can score more than the
terms of its mask could give together, so groups are scored from the highest
possible score down, until no other one can reach the item's tenth-best score.

Items are searched in batches whose terms fit in memory, whatever the number of
items; documents are read once for each batch.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.llm.common import stored, text_or_empty
from admitflow.session import ship_package

TOP = 10
BATCH_CHARACTERS = 1_000_000
LENGTH_SHARE = 75           # how many percent of the penalty depend on a document's length
UNIT = 1_000_000_000
# Digits, letters and every byte beyond ASCII belong to terms; the rest separates them. A-Z become a-z.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
COUNTED = "doc_id long, n_terms long, terms array<int>, times array<long>"


def terms(text: str) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return text.encode("utf-8", "replace").translate(FOLD).split()


def _count_terms(vocabulary: dict[bytes, int]) -> Callable:
    """Per document with terms: how many it has, and which query terms occur in it how often."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = [terms(text) for text in frame["text"]]
            found = [Counter(vocabulary[w] for w in document if w in vocabulary) for document in words]
            counted = pd.DataFrame({"doc_id": frame["doc_id"], "n_terms": [len(w) for w in words],
                                    "terms": [list(c) for c in found], "times": [list(c.values()) for c in found]})
            yield counted[counted["n_terms"] > 0]

    return count


def _masks(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct masks of matched terms, and the number of each document's mask."""
    packed = np.packbits(present, axis=0)
    words = np.zeros((present.shape[1], -(-len(packed) // 8) * 8), np.uint8)
    words[:, :len(packed)] = packed.T
    number = np.zeros(len(words), np.int64)
    for word in words.view(np.uint64).T:
        _, part = np.unique(word, return_inverse=True)
        number = number * (part.max() + 1) + part
        _, first, number = np.unique(number, return_index=True, return_inverse=True)
    return present[:, first].T, number


class _Block:
    """Postings and bitmaps of the query terms in some documents."""

    def __init__(self, docs: pd.DataFrame, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = docs["doc_id"].to_numpy(np.int64)
        row = np.repeat(np.arange(len(docs)), docs["terms"].map(len))
        term = np.concatenate(docs["terms"].to_list())
        times = np.concatenate(docs["times"].to_list()).astype(np.int64)
        length = LENGTH_SHARE * docs["n_terms"].to_numpy(np.int64) * n_docs // n_terms
        penalty = 8 * (100 - LENGTH_SHARE + length)
        value = weights[term] * (UNIT * times // (1000 * times + penalty[row]))
        order = np.argsort(term, kind="stable")
        held, starts = np.unique(term[order], return_index=True)
        self.postings = {t: (r, v) for t, r, v in zip(held.tolist(), np.split(row[order], starts[1:]),
                                                      np.split(value[order], starts[1:]))}
        self.most = {t: int(v.max()) for t, (_, v) in self.postings.items()}
        self.bitmaps = {}
        for t, (r, _) in self.postings.items():
            bitmap = np.zeros(len(docs), bool)
            bitmap[r] = True
            self.bitmaps[t] = np.packbits(bitmap)

    def scores(self, rows: np.ndarray, item: dict[int, int]) -> np.ndarray:
        total = np.zeros(len(rows), np.int64)
        for t, repeats in item.items():
            held, value = self.postings[t]
            at = np.minimum(np.searchsorted(held, rows), len(held) - 1)
            total += np.where(held[at] == rows, repeats * value[at], 0)
        return total

    def search(self, item: dict[int, int], ids: np.ndarray, scores: np.ndarray,
               top: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ids and scores, given the best ones of earlier blocks."""
        item = {t: repeats for t, repeats in item.items() if self.most.get(t, 0) > 0}
        if not item:
            return ids, scores
        present = np.unpackbits(np.stack([self.bitmaps[t] for t in item]), axis=1, count=len(self.ids))
        masks, mask_of = _masks(present)
        bound = masks @ np.array([repeats * self.most[t] for t, repeats in item.items()], np.int64)
        by_bound = np.argsort(-bound)
        members = np.split(np.argsort(mask_of, kind="stable"), np.cumsum(np.bincount(mask_of))[:-1])
        done = 0
        while True:
            # Groups are taken in growing handfuls, since most hold a document or two.
            needed = int(scores[-1]) if len(ids) == top else 1
            taken = by_bound[done:done + max(top, done)]
            taken = taken[bound[taken] >= needed]
            if not len(taken):
                return ids, scores
            done += len(taken)
            rows = np.concatenate([members[m] for m in taken])
            ids, scores = np.append(ids, self.ids[rows]), np.append(scores, self.scores(rows, item))
            order = np.lexsort((ids, -scores))[:top]
            ids, scores = ids[order], scores[order]


def _search(items: list[dict[int, int]], weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> Callable:
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(items)
        for frame in frames:
            frame = frame[frame["terms"].map(len) > 0]
            if len(frame):
                block = _Block(frame, weights, n_docs, n_terms)
                best = [block.search(item, *found, top) for item, found in zip(items, best)]
        for number, (ids, scores) in enumerate(best):
            yield pd.DataFrame({"item": number, "doc_id": ids, "score": scores})

    return search


def _search_batch(docs: DataFrame, batch: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    asked = batch.collect()
    texts = [Counter(terms(" ".join(sorted(r["texts"])))) for r in asked]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*texts)))}
    counted = stored(docs.mapInPandas(_count_terms(vocabulary), COUNTED), "query-terms")
    size = counted.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * size["docs"] + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(vocabulary))], np.int64)
    items = [{vocabulary[t]: repeats for t, repeats in text.items()} for text in texts]
    found = counted.mapInPandas(_search(items, weights, size["docs"], size["terms"], top),
                                "item int, doc_id long, score long")
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(asked)],
                                  f"item int, item_id {batch.schema['item_id'].dataType.simpleString()}")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (found.where("score > 0").withColumn("rank", place).where(F.col("rank") <= top)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of every item: item_id, rank, doc_id, score.

    ``docs`` need doc_id and text, ``items`` item_id and text; other columns are
    ignored. A term in few documents weighs more, its repeats in a document
    count less and less, and long documents count less than short ones. Equal
    scores rank by id. All scores are whole numbers, so reruns agree.

    Texts under one item_id form one item, repeated texts once; items without a
    term in any document give no rows. Documents without terms are not counted,
    those without an id are left out, and repeated rows rank separately.
    """
    ship_package(docs.sparkSession)
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    items = items.groupBy("item_id").agg(F.collect_set("text").alias("texts"),
                                         F.sum(F.char_length("text")).alias("characters"))
    batches = 1 + (items.agg(F.sum("characters")).first()[0] or 0) // BATCH_CHARACTERS
    number = F.pmod(F.xxhash64("item_id"), F.lit(batches))
    found = [_search_batch(docs, items.where(number == i).drop("characters"), top) for i in range(batches)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
