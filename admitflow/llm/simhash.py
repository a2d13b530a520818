"""Near duplicates by SimHash, with tiled exact comparison of fingerprints.

Two fingerprints within ``radius`` differing bits agree on at least one of
``radius + 1`` bit blocks. Distinct fingerprints are dealt out by each block's
value and sorted by it and by population count; consecutive rows form tiles,
and tiles that share a block value are compared bit by bit with numpy, unless
their population counts already differ by more than the radius. Block values
with very many fingerprints are split into slices whose pairs go to different
tasks, so no task holds an unbounded group and no link is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import stored, text_or_empty
from admitflow.llm.key_filter import key_filter
from admitflow.operators.graph import min_label_components
from admitflow.session import ship_package

SEED = 42
TILE = 256
SLICE_ROWS = 16_384
COUNTED_AT_ONCE = 1 << 16


def simhash(text: str, shingle_words: int = 3) -> int:
    """64-bit SimHash over word shingles, repeats included; 0 without words.

    A-Z are lower-cased and words are what white space separates. A bit is set
    if more than half the shingles' XXH64 values have it.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(line[a:b], SEED) for a, b in
                          zip(starts[:len(words) - span].tolist(), ends[span:].tolist())], np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[i:i + COUNTED_AT_ONCE].astype("<u8").view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        found = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), signed(text_or_empty(text_col)).alias("fingerprint"))


def _links(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Linked pairs between two tiles, or as few as keep the same rows connected."""
    near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
    near &= a[:, None] != b[None, :]
    if np.count_nonzero(near) > 4 * (len(a) + len(b)):
        left = near.any(axis=1)
        forest = np.zeros_like(near)
        while left.any():
            row = int(np.argmax(left))
            rows, columns = np.zeros_like(left), near[row].copy()
            forest[row] |= columns
            rows[row] = True
            while (more := near[:, columns].any(axis=1) & ~rows).any():
                # Each newly reached row hangs on one column; its other columns hang on it.
                for i in np.flatnonzero(more):
                    forest[i, np.argmax(near[i] & columns)] = True
                    forest[i] |= near[i] & ~columns
                    columns |= near[i]
                rows |= more
            left &= ~rows
        near = forest
    i, j = np.nonzero(near)
    return np.stack([a[i], b[j]], axis=1)


def _compare(radius: int):
    """Compare sorted rows (group, ones, fingerprint) tile by tile."""

    def run(frames):
        held: list[tuple] = []              # tiles that share the group at the end of the last one
        rest = None
        for frame in frames:
            rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            while len(rest) >= TILE:
                tile, rest = rest.iloc[:TILE], rest.iloc[TILE:]
                yield from _against(held, tile, radius)
        if rest is not None and len(rest):
            yield from _against(held, rest, radius)

    return run


def _against(held: list, tile: pd.DataFrame, radius: int):
    group = tile["group"].to_numpy()
    ones = tile["ones"].to_numpy()
    bits = tile["fingerprint"].to_numpy(np.int64).view(np.uint64)
    found = [_links(bits, bits, radius)]
    held[:] = [t for t in held if t[0][-1] == group[0]]
    shared = group == group[0]
    for other_group, other_ones, other_bits in held:
        same = other_group == group[0]
        if ones[shared].min() - other_ones[same].max() <= radius:
            found.append(_links(other_bits[same], bits[shared], radius))
    held.append((group, ones, bits))
    pairs = np.concatenate(found).view(np.int64)
    if len(pairs):
        yield pd.DataFrame({"a": pairs.min(axis=1), "b": pairs.max(axis=1)}).drop_duplicates()


def fingerprint_links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs (a, b) that connect all ``fingerprint`` values within ``radius`` bits."""
    blocks = radius + 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    values = F.array(*[
        F.struct(F.lit(i).alias("block"),
                 F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).alias("value"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])
    dealt = distinct.select("fingerprint", F.explode(values).alias("k")).select("fingerprint", "k.*")
    crowded = (dealt.groupBy("block", "value").count().where(F.col("count") > SLICE_ROWS)
               .select("block", "value", F.ceil(F.col("count") / SLICE_ROWS).cast("int").alias("slices")))
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), slices).cast("int")
    sliced = (dealt.join(crowded, ["block", "value"], "left").withColumn("slices", slices)
              .withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))))
    grouped = sliced.select(
        "fingerprint", F.bit_count("fingerprint").alias("ones"),
        F.xxhash64("block", "value", F.least("own", "other"), F.greatest("own", "other")).alias("group"))
    return (grouped.repartition("group").sortWithinPartitions("group", "ones")
            .mapInPandas(_compare(radius), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Fingerprints link at ``radius`` or fewer differing bits; component_id is the
    smallest doc_id reachable over links, the document's own included. Null and
    empty texts have fingerprint zero and link like any other; rows with a null
    id get a component but never name one, unless all its ids are null.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    links = stored(fingerprint_links(distinct, radius), "simhash-links")
    ends = links.select(F.explode(F.array("a", "b")).alias("code"), F.col("a").alias("name")).distinct()
    codes = ends.select("code").distinct()
    labels = min_label_components(ends, codes.select("code", F.col("code").alias("label")))
    members = labels.join(distinct, labels["code"] == distinct["fingerprint"]).select("fingerprint", "label", "first")
    smallest = members.groupBy("label").agg(F.min("first").alias("component_id"))
    linked = members.join(smallest, "label").select("fingerprint", "component_id")
    component = (distinct.join(linked, "fingerprint", "left")
                 .select("fingerprint", F.coalesce("component_id", "first").alias("component_id")))
    return (prints.join(component, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Ids should be unique; of rows repeating a kept id all stay. Rows with a null
    id stay. Only documents that may be dropped are shuffled.
    """
    found = near_duplicates(docs, shingle_words, radius, id_col, text_col)
    dropped = stored(found.where(F.col("doc_id") != F.col("component_id"))
                     .select(F.col("doc_id").alias("_dropped"), F.xxhash64("doc_id").alias("_key")), "simhash-dropped")
    may_drop = key_filter(dropped, "_key")(F.xxhash64(id_col))
    suspects = docs.where(may_drop)
    return docs.where(~may_drop).unionByName(
        suspects.join(dropped, suspects[id_col] == dropped["_dropped"], "left_anti"))
