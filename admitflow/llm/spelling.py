"""Spelling variants: words one letter apart, and the usual form of each.

A word's letters are a binary vector: one place for the first a, one for the
second a, and so on. An inserted or deleted letter changes one place, a
replaced one two. The places are dealt to four parts; whichever places differ,
leaving out one part (or two) leaves equal vectors, so every choice of parts to
leave out gives a signature. One changed letter also leaves half the word as it
was, and that half joins the signature to tell anagrams apart. Words meet in an
equi-join on signatures and are then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import stored
from admitflow.session import ship_package

LEAST_LENGTH = 7
LEAST_COUNT = 2
# How many times as common as a word its usual form must be.
MORE_COMMON = 10
PARTS = 4


def _mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of whole numbers (multiply and shift)."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def signatures(words: list[str]) -> np.ndarray:
    """Signatures of words of one length, a row each."""
    length = len(words[0])
    letters = np.frombuffer("".join(words).encode("utf-32-le", "replace"), "<u4").reshape(-1, length).astype(np.int64)
    order = np.sort(letters, axis=1)
    place = np.arange(length)
    starts = np.concatenate([np.ones((len(words), 1), bool), order[:, 1:] != order[:, :-1]], axis=1)
    nth = place - np.maximum.accumulate(np.where(starts, place, 0), axis=1)
    element = _mix(order << 32 | nth)
    part = element % PARTS
    sums = [np.where(part == p, element, 0).sum(axis=1, dtype=np.uint64) for p in range(PARTS)]
    whole = np.sum(sums, axis=0, dtype=np.uint64)
    spelled = _mix(letters << 32 | place)
    from_end = _mix(letters << 32 | place[::-1])

    found = []
    # ``shorter`` is the length of the shorter word of a pair: this one, or one that lacks a letter.
    for kind, shorter, left_out in ((0, length, 2), (1, length, 1), (1, length - 1, 1)):
        half = shorter // 2
        halves = (spelled[:, :half].sum(axis=1, dtype=np.uint64),
                  from_end[:, length - (shorter - half):].sum(axis=1, dtype=np.uint64))
        for number, parts in enumerate(combinations(range(PARTS), left_out)):
            rest = _mix(whole - np.sum([sums[p] for p in parts], axis=0, dtype=np.uint64))
            for side, kept in enumerate(halves):
                tag = ((shorter * 2 + kind) * 2 + side) * 16 + number
                found.append(_mix(rest ^ kept ^ _mix(np.array([tag]))))
    return np.stack(found, axis=1).view(np.int64)


def _sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, same_length in frame.groupby(frame["word"].str.len()):
            keys = signatures(same_length["word"].to_list())
            yield pd.DataFrame({"key": keys.ravel(), "word": np.repeat(same_length["word"].to_numpy(), keys.shape[1]),
                                "n": np.repeat(same_length["n"].to_numpy(), keys.shape[1])})


def near_words(words: DataFrame) -> DataFrame:
    """Distinct words (word, n) one letter apart: word, near, near_n, each pair both ways round."""
    keyed = words.mapInPandas(_sign, "key long, word string, n long")
    # Few words make very many signatures, and Spark only knows how small the words are: it must not broadcast them.
    a, b = keyed.alias("a"), keyed.hint("merge").alias("b")
    pairs = (a.join(b, F.col("a.key") == F.col("b.key"))
             .where((F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)))
    both = F.array(*[F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"),
                              F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")])
    # A word has few near words, so it can own all of them; one shuffle serves this and what follows by word.
    return (pairs.select(F.explode(both).alias("pair")).select("pair.*").repartition("word")
            .groupBy("word", "near").agg(F.first("near_n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root of every word with a form; each pass doubles the steps followed."""
    # Compressed files of words look small enough to broadcast long after the words themselves are not.
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        followed = roots.join(onward, "root", "left")
        if followed.where(F.col("next").isNotNull()).isEmpty():
            return roots
        roots = stored(followed.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def word_forms(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
               more_common: int = MORE_COMMON) -> DataFrame:
    """One row per distinct word: word, form, root, n, n_near, form_n.

    ``words`` has one row for each occurrence, in column ``word``. Words shorter
    than ``least_length`` (at least 2) or rarer than ``least_count`` are left
    out, nulls too. ``n_near`` counts the words that differ by one inserted,
    deleted or replaced letter. The form is the most common of them (the first
    by code point among equals), if it is ``more_common`` times as common as the
    word; following forms from a word leads to its root. No words, no rows.
    """
    ship_package(words.sparkSession)
    counted = stored(words.where(F.char_length("word") >= least_length).groupBy("word")
                     .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.rarity") >= more_common * F.col("n")
    found = stored(counted.join(near, "word", "left")
                   .select("word", F.when(usual, F.col("best.near")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(usual, -F.col("best.rarity")).alias("form_n")), "near-words")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return (found.join(roots.hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
