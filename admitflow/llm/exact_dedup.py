"""Exact duplicates by exchange of compressed fingerprints.

Partitions sort the fingerprints of their texts and send them, Golomb-coded, to
owners of fingerprint ranges. An owner answers each message with a bitmap of
the fingerprints that others (or the sender itself) also hold. Only those
suspects' texts are then shuffled and compared byte by byte; all other
documents stay where they are. A text repeated in a partition is sent once, so
a group of copies costs an owner one fingerprint per message, however large.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import stored, text_or_empty
from admitflow.llm.key_filter import key_filter
from admitflow.session import ship_package

PRINT_BITS = 48
MESSAGE_ROWS = 1_000_000
MESSAGE = ("message long, owner int, prints long, shift int, quotients binary, remainders binary, "
           "repeated binary")


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct values as gaps: unary quotients, and remainders of ``shift`` bits."""
    gaps = np.diff(values, prepend=np.int64(0))
    shift = max(0, int(values[-1] // len(values)).bit_length() - 1)
    ends = np.cumsum((gaps >> shift) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, dtype=bool)
    unary[ends] = True
    low = (gaps[:, None] >> np.arange(shift)) & 1
    return shift, np.packbits(unary).tobytes(), np.packbits(low.astype(bool).ravel()).tobytes()


def golomb_decode(count: int, shift: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:count]
    high = np.diff(ends, prepend=-1) - 1
    low = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * shift).reshape(count, shift)
    return np.cumsum((high << shift) + low.astype(np.int64) @ (np.int64(1) << np.arange(shift, dtype=np.int64)))


def _messages(owners: int):
    """Encode a partition's fingerprints, one message per owner and million rows."""
    width = (1 << PRINT_BITS) // owners + 1

    def encode(prints: np.ndarray, first: int) -> pd.DataFrame:
        values, counts = np.unique(prints, return_counts=True)
        cuts = np.searchsorted(values, np.arange(owners + 1, dtype=np.int64) * width)
        rows = []
        for owner in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[owner], cuts[owner + 1])
            rows.append((first + len(rows), owner, part.stop - part.start,
                         *golomb_encode(values[part] - owner * width),
                         np.packbits(counts[part] > 1).tobytes()))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in MESSAGE.split(", ")])

    def send(frames):
        held, rows, number = [], 0, TaskContext.get().partitionId() << 32
        for frame in frames:
            held.append(frame["fingerprint"].to_numpy(np.int64))
            rows += len(frame)
            if rows >= MESSAGE_ROWS:
                yield (sent := encode(np.concatenate(held), number))
                held, rows, number = [], 0, number + len(sent)
        if rows:
            yield encode(np.concatenate(held), number)

    return send


def _answer(frame: pd.DataFrame) -> pd.DataFrame:
    """An owner's bitmaps: which fingerprints of each message have another holder."""
    sent = [golomb_decode(r.prints, r.shift, r.quotients, r.remainders) for r in frame.itertuples()]
    repeated = [np.unpackbits(np.frombuffer(r.repeated, np.uint8), count=r.prints) for r in frame.itertuples()]
    values, index, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    held_twice = counts > 1
    held_twice[index[np.concatenate(repeated).astype(bool)]] = True
    bitmaps = np.split(held_twice[index], np.cumsum([len(s) for s in sent])[:-1])
    return pd.DataFrame({"message": frame["message"], "bitmap": [np.packbits(b).tobytes() for b in bitmaps]})


def suspect_fingerprints(prints: DataFrame, owners: int) -> DataFrame:
    """Fingerprints held more than once, from a stored table with ``fingerprint``."""
    width = (1 << PRINT_BITS) // owners + 1
    sent = stored(prints.select("fingerprint").mapInPandas(_messages(owners), MESSAGE), "fingerprints")
    answers = sent.groupBy("owner").applyInPandas(_answer, "message long, bitmap binary")

    def suspects(frames):
        for frame in frames:
            for r in frame.itertuples():
                marked = np.unpackbits(np.frombuffer(r.bitmap, np.uint8), count=r.prints).astype(bool)
                values = golomb_decode(r.prints, r.shift, r.quotients, r.remainders)[marked]
                yield pd.DataFrame({"fingerprint": values + r.owner * width})

    return sent.drop("repeated").join(answers, "message").mapInPandas(suspects, "fingerprint long")


@dataclass
class Copies:
    """Digests of all rows, groups of equal texts, and the test for suspects."""

    digests: DataFrame          # doc_id, row, text_sha256
    groups: DataFrame           # text_sha256, keep_id, keep_row, group_size; groups of two or more
    may_repeat: object          # fingerprint column -> boolean column


def normalised(text_col: str) -> F.Column:
    """White space runs as one space; runs that already are one space are skipped over."""
    return F.regexp_replace(text_or_empty(text_col), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def fingerprint(digest: str) -> F.Column:
    return F.conv(F.substring(digest, 1, PRINT_BITS // 4), 16, 10).cast("long")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                owners: int | None = None) -> Copies:
    spark = docs.sparkSession
    ship_package(spark)
    owners = owners or max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    text = normalised(text_col)
    digests = stored(docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                                 F.sha2(text.cast("binary"), 256).alias("text_sha256")), "digests")
    prints = digests.select(fingerprint("text_sha256").alias("fingerprint"))
    may_repeat = key_filter(suspect_fingerprints(prints, owners), "fingerprint")

    # Byte verification: equal digests count as copies only if one text stands behind them.
    texts = (docs.select(text.alias("text")).select("text", F.sha2(F.col("text").cast("binary"), 256).alias("sha"))
             .where(may_repeat(fingerprint("sha")))
             .groupBy("sha", "text").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("sha").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n"))
             .where("texts = 1 AND n > 1").select(F.col("sha").alias("text_sha256")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    groups = (digests.where(may_repeat(fingerprint("text_sha256"))).groupBy("text_sha256")
              .agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
              .join(texts, "text_sha256")
              .select("text_sha256", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"),
                      "group_size"))
    return Copies(digests, stored(groups, "copy-groups"), may_repeat)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after every run of white space becomes one
    space; null counts as empty. The smallest id of a group stays (a null id
    only if there is no other); of repeated rows with that id one stays.
    """
    found = find_copies(docs, id_col, text_col)
    return (found.digests.join(found.groups, "text_sha256", "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id"))
                    .otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
                    "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the copies that ``exact_duplicates`` drops; only suspects are shuffled."""
    found = find_copies(docs, id_col, text_col)
    marked = docs.select(F.struct("*").alias("doc"), normalised(text_col).alias("_text")).withColumn(
        "_sha", F.sha2(F.col("_text").cast("binary"), 256))
    suspect = found.may_repeat(fingerprint("_sha"))
    kept = found.groups.select(F.col("text_sha256").alias("_sha"), F.col("keep_id").alias("_keep"),
                               F.lit(True).alias("_grouped"))
    checked = marked.where(suspect).join(kept, "_sha", "left")
    first = (checked.where(F.col("_grouped") & F.col(f"doc.{id_col}").eqNullSafe(F.col("_keep")))
             .dropDuplicates(["_sha"]))
    single = checked.where(F.col("_grouped").isNull())
    return (marked.where(~suspect).select("doc.*")
            .unionByName(single.select("doc.*")).unionByName(first.select("doc.*")))
