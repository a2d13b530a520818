"""SimHash fingerprints from weighted terms, and a search by Hamming distance.

A term is a word together with the word after it (the last word stands alone).
It weighs as many stretches of ``STRETCH`` terms as it occurs in, so that a run
of one repeated word cannot outvote the rest of a text. Two 64-bit hashes of
every term vote on 128 signed bits with that weight, for ones and against
zeros; a bit is set where the ones win. The
share of bits in which two fingerprints differ estimates the angle between
their texts' term vectors, from which ``likeness`` is computed.

Everything runs as Spark expressions. Votes are summed where the text is read,
so only one short row a text is shuffled, however long or common the text.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.llm.exact_dedup import normalised

BITS = 128
WORDS = BITS // 64
RADIUS = 4
STRETCH = 16
# Captures a word and, where there is one, the word after it, then moves on by one word.
TERM = r"(?=([^ ]++(?: [^ ]++)?+))[^ ]++"
# Two counters of 32 bits share one sum: one for a low bit, one for the bit 32 places up.
PAIR_OF_BITS = 0x0000000100000001
LOW_COUNT = 0xFFFFFFFF


def terms(text_col: str = "text") -> Column:
    """All terms of a text in order, lower-cased, repeats included; null counts as empty."""
    return F.regexp_extract_all(F.lower(normalised(text_col)), F.lit(TERM), F.lit(1))


def weighted_hashes(text_col: str = "text") -> Column:
    """A hash for each term and each stretch of terms that holds it."""
    def distinct_in(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(STRETCH))
        return F.flatten(F.transform(starts, lambda s: F.array_distinct(F.slice(hashes, s, STRETCH))))

    # The one-element array keeps the hashes from being computed anew for every stretch.
    return F.transform(F.array(F.transform(terms(text_col), lambda t: F.xxhash64(t))), distinct_in)[0]


def fingerprint_texts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``texts`` with ``fingerprint`` (two longs) in place of the text column.

    Every row gives one row, repeated rows too; equal texts get equal
    fingerprints. Null and empty texts and texts of white space alone get
    fingerprint zero. Other columns may have any name and are kept.
    """
    kept = [F.col(f"`{c}`") for c in texts.columns if c != text_col]
    # Rows are numbered before their terms are unfolded, or every term would get its own number.
    numbered = texts.select(F.struct(F.monotonically_increasing_id().alias("row"), F.struct(*kept, F.lit(0))
                                     .alias("kept")).alias("of"), weighted_hashes(text_col).alias("terms"))
    rows = numbered.select("of", F.explode_outer("terms").alias("term"))
    hashes = [F.when(F.col("term").isNotNull(), F.xxhash64("term", F.lit(i))).otherwise(0).alias(f"h{i}")
              for i in range(WORDS)]
    votes = [F.sum(F.shiftrightunsigned(f"h{i}", j).bitwiseAND(F.lit(PAIR_OF_BITS))).alias(f"v{i}_{j}")
             for i in range(WORDS) for j in range(32)]
    counted = rows.select("of", "term", *hashes).groupBy("of").agg(F.count("term").alias("n"), *votes)

    def word(i: int) -> Column:
        bits = F.lit(0).cast("long")
        for j in range(32):
            low = F.col(f"v{i}_{j}").bitwiseAND(F.lit(LOW_COUNT))
            high = F.shiftrightunsigned(f"v{i}_{j}", 32)
            for votes_for, place in ((low, j), (high, j + 32)):
                set_bit = F.shiftleft(F.lit(1).cast("long"), place)
                bits = bits.bitwiseOR(F.when(2 * votes_for > F.col("n"), set_bit).otherwise(0))
        return bits

    return counted.select(*[F.col("of.kept").getField(c).alias(c) for c in texts.columns if c != text_col],
                          F.array(*[word(i) for i in range(WORDS)]).alias("fingerprint"))


def differing_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(1, WORDS)),
               F.bit_count(F.col(a)[0].bitwiseXOR(F.col(b)[0])))


def likeness(a: str, b: str) -> Column:
    """The cosine that two fingerprints estimate: 1 for equal ones, 0 for unrelated texts."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(3.141592653589793 / BITS) * differing_bits(a, b)))


def as_hex(c: str) -> Column:
    """32 lower-case hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(F.col(c)[i]), 16, "0") for i in range(WORDS)]))


def _tables(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint once per permuted table, with the key it has there.

    Of ``radius + 2`` blocks of bits, two fingerprints within ``radius`` bits
    agree on at least two, so some table that leads with two blocks joins them.
    """
    edges = [round(BITS * i / (radius + 2)) for i in range(radius + 3)]

    def block(lo: int, hi: int) -> Column:
        parts = []
        for i in range(WORDS):
            a, b = max(lo, 64 * i) - 64 * i, min(hi, 64 * (i + 1)) - 64 * i
            if a < b:
                mask = (1 << (b - a)) - 1
                parts.append(F.shiftrightunsigned(F.col("fingerprint")[i], a).bitwiseAND(
                    F.lit(mask if mask < 1 << 63 else -1)))
        return F.xxhash64(*parts)

    keys = [F.xxhash64(F.lit(number), block(*edges[i:i + 2]), block(*edges[j:j + 2]))
            for number, (i, j) in enumerate(combinations(range(radius + 2), 2))]
    return prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))


def within_radius(queries: DataFrame, known: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Each distinct query ``fingerprint`` with every known one (``found``) within ``radius`` bits.

    No pair is missed. Fingerprints are compared only where a table's key
    agrees, and equal ones count once on each side, so copies cost nothing.
    """
    asked = _tables(queries.select("fingerprint").distinct(), radius)
    stored = _tables(known.select("fingerprint").distinct(), radius).withColumnRenamed("fingerprint", "found")
    pairs = asked.join(stored, "key").where(differing_bits("fingerprint", "found") <= radius)
    return pairs.select("fingerprint", "found", differing_bits("fingerprint", "found").alias("bits")).distinct()
