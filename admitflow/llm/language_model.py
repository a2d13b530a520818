"""Hierarchical Pitman-Yor language model over words.

Each word is drawn in the restaurant of the word before it. Every previous word
has a restaurant of its own; their parent is the root, which has no context, so
rare contexts borrow from all text. A customer sits at a table already serving
its word, or opens one, which sends a customer to the root. Gibbs sweeps reseat
the customers of every word; the predictive probabilities of the later sweeps
are averaged.

The work is dealt out by word. Chunks of documents send their distinct
(word, word before) cells with counts to the word's owner, however often a pair
occurs; owners hold the seating. A restaurant's cells lie with many owners, so
between sweeps its totals are added up in a table keyed by context, which is
joined back to the owners. Owners answer each chunk's cells with probabilities,
and the chunk adds them up per document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.llm.common import stored, stored_at, text_or_empty
from admitflow.session import hadoop_path, shared_dir, ship_package

DISCOUNT = {"context": 0.8, "root": 0.6}
STRENGTH = 1.0
BURN_IN, SAMPLES = 2, 3
CHUNK_TOKENS = 750_000
TEXTS_AT_ONCE = 500                   # texts that a Python worker holds besides its chunk
WORD_BITS = 48                        # words are told apart by this much of their hash
END = b" "                            # the end of a text; no word holds a space
STEPS = 3000.0                        # log10 probabilities travel in steps of 1/3000

CHUNK = ("chunk long, owner int, words binary, cells binary, contexts binary, places binary, counts binary, "
         "refs binary, lengths binary")
TOTALS = "home: int, contexts: binary, customers: binary, tables: binary"
SEATING = ("chunk long, owner int, asked binary, cells binary, places binary, counts binary, tables binary, "
           f"root_tables binary, average binary, totals array<struct<{TOTALS}>>, "
           "root_customers long, root_opened long, learned long")


def pack_ints(values: np.ndarray, kind: str) -> bytes:
    """Integers with equal-weight bytes side by side, which compress well."""
    return values.astype(kind).view(np.uint8).reshape(len(values), np.dtype(kind).itemsize).T.tobytes()


def unpack_ints(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel().astype(np.int64)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)


class Chunk:
    """Tokens of some documents, as ids of the chunk's own words."""

    def __init__(self):
        self.ids: dict[bytes, int] = {END: 0}
        self.tokens: list[np.ndarray] = []
        self.docs: list[tuple] = []
        self.size = 0

    def add(self, doc, held_out: bool, text: str) -> None:
        words = text.encode("utf-8", "replace").lower().split()
        ids = self.ids
        found = [ids.setdefault(w, len(ids)) for w in words]
        self.tokens.append(np.array([*found, 0], dtype=np.int32))
        self.docs.append((doc, held_out))
        self.size += len(found) + 1

    def rows(self, number: int, owners: int) -> list[dict]:
        """One message of cells per owner, and one row that keeps each document's cells."""
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(w) for w in self.ids), np.uint64, len(self.ids))
        words, place = np.unique((hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_inverse=True)
        tokens = place[np.concatenate(self.tokens)]
        lengths = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        before = np.concatenate((place[:1], tokens[:-1]))     # a text starts after an end
        keys, refs = np.unique(tokens * len(words) + before, return_inverse=True)
        learns = np.repeat([not held for _, held in self.docs], lengths)
        counts = np.bincount(refs, learns, len(keys)).astype(np.int64)
        refs = np.sort(refs + np.repeat(np.arange(len(lengths)), lengths) * len(keys)) % len(keys)

        word, context = np.divmod(keys, len(words))
        edges = np.searchsorted(words[word], np.arange(owners + 1) * _width(owners))
        rows = []
        for owner in np.flatnonzero(np.diff(edges)):
            part = slice(edges[owner], edges[owner + 1])
            starts = _runs(word[part])
            contexts, places = np.unique(context[part], return_inverse=True)
            rows.append({"chunk": number, "owner": int(owner),
                         "words": pack_ints(np.diff(words[word[part][starts]], prepend=0), "<u8"),
                         "cells": pack_ints(np.diff(starts, append=part.stop - part.start), "<u4"),
                         "contexts": pack_ints(np.diff(words[contexts], prepend=0), "<u8"),
                         "places": pack_ints(places, "<u4"), "counts": pack_ints(counts[part], "<u8")})
        rows.append({"chunk": number, "owner": -1, "refs": pack_ints(np.diff(refs, prepend=0), "<i4"),
                     "cells": pack_ints(np.diff(_runs(word), append=len(word)), "<u4"),
                     "lengths": pack_ints(lengths, "<u4"), "docs": self.docs})
        return rows


def _width(parts: int) -> int:
    """Word hashes that each of ``parts`` equal ranges spans."""
    return (1 << WORD_BITS) // parts + 1


def _cells(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, word before and training count of each cell of a chunk's message."""
    words, contexts = (np.cumsum(unpack_ints(x, "<u8")) for x in (row.words, row.contexts))
    return (np.repeat(words, unpack_ints(row.cells, "<u4")), contexts[unpack_ints(row.places, "<u4")],
            unpack_ints(row.counts, "<u8"))


def reseat(customers: np.ndarray, pull: np.ndarray, discount: float, rng) -> np.ndarray:
    """Tables after seating every cell's customers one by one.

    ``pull`` is the weight of opening a table. Up to 32 customers sit down singly,
    later ones in groups of a sixteenth of those present.
    """
    tables = (customers > 0).astype(np.int64)
    order = np.argsort(-customers, kind="stable")
    sizes, present = -customers[order], 1
    while active := int(np.searchsorted(sizes, -present, side="left")):
        at = order[:active]
        group = max(1, present // 16) if present >= 32 else 1
        new = pull[at] / (pull[at] + present - discount * tables[at])
        tables[at] += rng.binomial(np.minimum(group, customers[at] - present), np.clip(new, 0, 1))
        present += group
    return tables


class Seating:
    """The tables of one owner's words in the restaurants of all words before them.

    ``cells`` counts the contexts of each word, ``places`` is each cell's position in ``contexts``.
    """

    def __init__(self, cells, places, counts, contexts):
        self.cells, self.places, self.counts, self.contexts = cells, places, counts, contexts
        self.starts = np.cumsum(cells) - cells
        self.tables = (counts > 0).astype(np.int64)
        self.root_tables = (self.root_customers() > 0).astype(np.int64)
        self.average = np.zeros(len(counts))

    def root_customers(self) -> np.ndarray:
        return np.add.reduceat(self.tables, self.starts)

    def sweep(self, customers, tables, root: tuple[int, int], types: int, sample: int, rng) -> None:
        """Add this seating's predictions to the average from ``sample`` 1 on, then reseat all customers.

        ``customers`` and ``tables`` are the totals of the restaurants in ``contexts``, ``root`` those of the root.
        """
        def level(name, all_customers, all_tables, own, own_tables, above):
            """Predictions in a restaurant, and the weight of opening a table there."""
            pull = (STRENGTH + DISCOUNT[name] * all_tables) * above
            return (own - DISCOUNT[name] * own_tables + pull) / (STRENGTH + all_customers), pull

        at_root, root_pull = level("root", *root, self.root_customers(), self.root_tables,
                                   np.full(len(self.cells), 1 / types))
        here, pull = level("context", customers[self.places], tables[self.places], self.counts, self.tables,
                           np.repeat(at_root, self.cells))
        if sample > 0:
            self.average += (here - self.average) / sample
        self.tables = reseat(self.counts, pull, DISCOUNT["context"], rng)
        self.root_tables = reseat(self.root_customers(), root_pull, DISCOUNT["root"], rng)

    def totals(self, homes: int) -> list[dict]:
        """This owner's customers and tables in each restaurant, one message for each range of contexts."""
        customers, tables = (np.bincount(self.places, x, len(self.contexts)) for x in (self.counts, self.tables))
        edges = np.searchsorted(self.contexts, np.arange(homes + 1) * _width(homes))
        parts = [(int(home), slice(edges[home], edges[home + 1])) for home in np.flatnonzero(np.diff(edges))]
        return [{"home": home, "contexts": pack_ints(np.diff(self.contexts[part], prepend=0), "<u8"),
                 "customers": pack_ints(customers[part], "<u8"), "tables": pack_ints(tables[part], "<u8")}
                for home, part in parts]

    def row(self, owner: int, homes: int) -> dict:
        log = np.round(-np.log10(self.average) * STEPS) if self.average.any() else self.average[:0]
        return {"chunk": -1, "owner": owner, "asked": None, "cells": pack_ints(self.cells, "<u4"),
                "places": pack_ints(self.places, "<u4"), "counts": pack_ints(self.counts, "<u8"),
                "tables": pack_ints(self.tables, "<u4"), "root_tables": pack_ints(self.root_tables, "<u4"),
                "average": pack_ints(log, "<u2"), "totals": self.totals(homes),
                "root_customers": int(self.root_customers().sum()), "root_opened": int(self.root_tables.sum()),
                "learned": int(self.counts.sum())}

    @classmethod
    def read(cls, row) -> Seating:
        contexts = [np.cumsum(unpack_ints(t["contexts"], "<u8")) for t in row.totals]
        seating = cls(unpack_ints(row.cells, "<u4"), unpack_ints(row.places, "<u4"), unpack_ints(row.counts, "<u8"),
                      np.concatenate(contexts))
        seating.tables, seating.root_tables = unpack_ints(row.tables, "<u4"), unpack_ints(row.root_tables, "<u4")
        if row.average:
            seating.average = 10 ** (unpack_ints(row.average, "<u2") / -STEPS)
        return seating


def open_seating(messages: list) -> tuple[Seating, list[np.ndarray]]:
    """An owner's first seating, one table for each cell seen, and where each message's cells are in it."""
    parts = [_cells(m) for m in messages]
    word, context, counts = (np.concatenate(c) for c in zip(*parts))
    order = np.lexsort((context, word))
    word, context = word[order], context[order]
    new = np.concatenate(([True], (word[1:] != word[:-1]) | (context[1:] != context[:-1])))
    starts, at = np.flatnonzero(new), np.empty_like(order)
    at[order] = np.cumsum(new) - 1
    contexts, places = np.unique(context[starts], return_inverse=True)
    seating = Seating(np.diff(_runs(word[starts]), append=len(starts)), places,
                      np.add.reduceat(counts[order], starts), contexts)
    return seating, np.split(at, np.cumsum([len(p[0]) for p in parts])[:-1])


def add_totals(frame: pd.DataFrame) -> pd.DataFrame:
    """Customers and tables of a range of restaurants over all owners, for each owner in its own order."""
    contexts = [np.cumsum(unpack_ints(x, "<u8")) for x in frame["contexts"]]
    ends = np.cumsum([len(c) for c in contexts])[:-1]
    at = np.unique(np.concatenate(contexts), return_inverse=True)[1]
    sums = {name: [pack_ints(x, "<u8") for x in np.split(
        np.bincount(at, np.concatenate([unpack_ints(x, "<u8") for x in frame[name]]))[at], ends)]
        for name in ("customers", "tables")}
    return frame[["owner", "home"]].assign(**sums)


def _kept(df: DataFrame, path: str) -> DataFrame:
    """``stored_at``, removing the write's shuffle files at once: each is as large as a seating."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    usual = conf.get(setting)
    conf.set(setting, "true")
    try:
        return stored_at(df, path)
    finally:
        conf.set(setting, usual)


def score_texts(docs: DataFrame, held_out: F.Column, id_col: str = "doc_id", text_col: str = "text",
                owners: int | None = None) -> DataFrame:
    """Log10 probabilities of whole texts under a model learned from the rows not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one unigrams) and score. A-Z are lower-cased;
    tokens are the words between white space and one end, so null and empty texts
    are a single token. Unseen words share one more type. Repeated rows are
    scored, and learned from, each on their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    owners = owners or max(8, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    doc = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("held_out", T.BooleanType())])
    schema = T.StructType([*T.StructType.fromDDL(CHUNK).fields, T.StructField("docs", T.ArrayType(doc))])

    def split(frames):
        number, chunk = TaskContext.get().partitionId() << 32, Chunk()

        def done():
            return pd.DataFrame(chunk.rows(number, owners), columns=schema.names).astype(object).where(
                lambda f: f.notna(), None)

        for frame in frames:
            for row in frame.itertuples():
                chunk.add(None if pd.isna(row.doc_id) else row.doc_id, row.held_out, row.text)
                if chunk.size >= CHUNK_TOKENS:
                    yield done()
                    number, chunk = number + 1, Chunk()
        if chunk.docs:
            yield done()

    def drop(path: str) -> None:
        """Remove a folder written above and read for the last time."""
        files, folder = hadoop_path(spark, path)
        files.delete(folder, True)

    chunks_path = shared_dir(spark, "lm-chunks")
    chunks = stored_at(docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                                   text_or_empty(text_col).alias("text")).mapInPandas(split, schema),
                       chunks_path, TEXTS_AT_ONCE)
    homes = max(1, owners // 4)

    def seat(frame: pd.DataFrame) -> pd.DataFrame:
        owner = int(frame["owner"].iloc[0])
        seating, asked = open_seating(list(frame.itertuples()))
        return pd.DataFrame([seating.row(owner, homes), *(
            {"chunk": chunk, "owner": owner, "asked": pack_ints(np.diff(at, prepend=0), "<u4")}
            for chunk, at in zip(frame["chunk"], asked))]).astype(object).where(lambda f: f.notna(), None)

    sent = chunks.where("owner >= 0").select("chunk", "owner", "words", "cells", "contexts", "places", "counts")
    opened = _kept(sent.groupBy("owner").applyInPandas(seat, SEATING), shared_dir(spark, "lm-opened"))
    texts = stored(chunks.where("owner < 0").select("chunk", "cells", "refs", "lengths", "docs"), "lm-texts")
    drop(chunks_path)
    seatings, path = opened.where("chunk < 0"), None

    def sums(*names: str) -> tuple[int, ...]:
        return tuple(seatings.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in names]).first())

    # At first every known word has one table in the root, so its tables count the vocabulary.
    *root, train_tokens = sums("root_customers", "root_opened", "learned")
    known_types = root[1]

    for step in range(BURN_IN + SAMPLES):
        def sweep(seated: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
            row, totals = next(seated.itertuples()), totals.sort_values("home")
            seating = Seating.read(row)
            customers, tables = (np.concatenate([unpack_ints(x, "<u8") for x in totals[c]]) for c in ("customers", "tables"))
            seating.sweep(customers, tables, root, known_types + 1, step - BURN_IN + 1,
                          np.random.default_rng([step, row.owner]))
            return pd.DataFrame([seating.row(row.owner, homes)])

        totals = (seatings.select("owner", F.inline("totals")).groupBy("home")
                  .applyInPandas(add_totals, "owner int, home int, customers binary, tables binary"))
        replaced, path = path, shared_dir(spark, "lm-seating")
        seatings = _kept(seatings.groupBy("owner").cogroup(totals.groupBy("owner")).applyInPandas(sweep, SEATING), path)
        if step < BURN_IN + SAMPLES - 1:
            root = sums("root_customers", "root_opened")
        if replaced:
            drop(replaced)

    def answer(messages: pd.DataFrame, seated: pd.DataFrame) -> pd.DataFrame:
        row = next(seated.itertuples())
        cells, log = unpack_ints(row.cells, "<u4"), unpack_ints(row.average, "<u2")
        counts = np.add.reduceat(unpack_ints(row.counts, "<u8"), np.cumsum(cells) - cells)
        word, rows = np.repeat(np.arange(len(cells)), cells), []
        for m in messages.itertuples():
            at = np.cumsum(unpack_ints(m.asked, "<u4"))
            words = word[at]
            rows.append((m.chunk, m.owner, pack_ints(log[at], "<u2"), pack_ints(counts[words[_runs(words)]], "<u8")))
        return pd.DataFrame(rows, columns=["chunk", "owner", "log", "known"])

    answers = (opened.where("chunk >= 0").select("chunk", "owner", "asked").groupBy("owner")
               .cogroup(seatings.select("owner", "cells", "counts", "average").groupBy("owner"))
               .applyInPandas(answer, "chunk long, owner int, log binary, known binary"))

    def add_up(kept: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        answered = answered.sort_values("owner")
        log = np.concatenate([unpack_ints(x, "<u2") for x in answered["log"]]) / -STEPS
        counts = np.concatenate([unpack_ints(x, "<u8") for x in answered["known"]])
        row = next(kept.itertuples())
        counts = np.repeat(counts, unpack_ints(row.cells, "<u4"))
        refs, lengths = np.cumsum(unpack_ints(row.refs, "<i4")), unpack_ints(row.lengths, "<u4")
        starts = np.cumsum(lengths) - lengths
        base = np.log10((counts + 1) / (train_tokens + known_types + 1))
        return pd.DataFrame({
            "doc_id": [d["doc_id"] for d in row.docs], "held_out": [d["held_out"] for d in row.docs],
            "n_tokens": lengths, "n_known": np.add.reduceat((counts > 0).astype(np.int64)[refs], starts),
            "train_tokens": train_tokens, "base_score": np.add.reduceat(base[refs], starts),
            "score": np.add.reduceat(log[refs], starts)})

    result = T.StructType([*doc.fields, *T.StructType.fromDDL(
        "n_tokens long, n_known long, train_tokens long, base_score double, score double").fields])
    return (texts.groupBy("chunk")
            .cogroup(answers.groupBy("chunk")).applyInPandas(add_up, result))
