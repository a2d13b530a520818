"""Approximate nearest neighbours from shifted space-filling curves.

Several random projections, each with its own shift of the grid, order the
vectors along Hilbert curves. Spark cuts every ordering into key ranges of
about two thousand vectors. A query visits the ranges around its own key on all
curves; the best candidates of all ranges merge and are ranked by their exact
distance. Equal vectors travel once, with the few smallest ids that can matter.

How wide these windows must be depends on the data. A few dozen queries are
compared with every vector first, and the narrowest window that finds the asked
share of their true neighbours serves all queries. Where vectors have so little
structure that such windows would cost more than comparing with every vector
once, queries visit all ranges of one curve, and results are exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.llm.common import stored
from admitflow.session import ship_package

CURVES = 4
AXES, AXIS_BITS = 8, 7
RANGE_ROWS = 2048
RECALL = 0.95                 # share of true neighbours that windows are made wide enough for
SAMPLE_QUERIES = 64           # queries whose true neighbours set the width
VISITORS = 4096               # queries compared with one range in one task
BLOCK = 512                   # queries in one matrix of distances


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of grid cells (rows x axes, below 2**bits).

    From the top bit down, each axis either mirrors or swaps the lower bits of
    the first axis; a Gray code over the axes then gives the order.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            mirrored = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(mirrored, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(mirrored, low, swapped)
            x[axis] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def curve_keys(vectors: np.ndarray, scale: float, curves: int) -> np.ndarray:
    """Hilbert keys of each vector on each curve; the same for every caller."""
    rng = np.random.default_rng(vectors.shape[1])
    keys = []
    for _ in range(curves):
        axes, shift = rng.normal(size=(vectors.shape[1], AXES)), rng.uniform(size=AXES)
        # Projections of one scale, squashed to about even use of the grid.
        spread = (1 + np.tanh(0.8 * (vectors @ axes) / scale)) / 2
        keys.append(hilbert_keys(((spread + shift) / 2 * (1 << AXIS_BITS)).astype(np.int64), AXIS_BITS))
    return np.stack(keys, axis=1)


def _usable(vector: str) -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def compare(candidates: pd.DataFrame, visitors: pd.DataFrame, k: int) -> pd.DataFrame:
    """query, vec_id and score of the ``k`` + 1 nearest candidates of each visitor, ties by id.

    ``candidates``: ids (those of one vector) and vector; ``visitors``: query and
    asked, its vector. Matrix products choose the candidates, whose distance is then exact.
    """
    found = [pd.DataFrame({"query": [], "ids": [], "score": []})]
    lengths, asked_lengths = candidates["vector"].map(len), visitors["asked"].map(len)
    for length in set(lengths) & set(asked_lengths):
        ids = candidates["ids"][lengths == length].to_numpy()
        others = np.stack(candidates["vector"][lengths == length]).astype(np.float64)
        asked = visitors[asked_lengths == length]
        squares, last = (others ** 2).sum(axis=1), min(k, len(others) - 1)
        for start in range(0, len(asked), BLOCK):
            block = asked.iloc[start:start + BLOCK]
            mine = np.stack(block["asked"]).astype(np.float64)
            own = (mine ** 2).sum(axis=1)[:, None]
            near = own + squares - 2 * mine @ others.T
            # All ties at the last place stay, so the smallest ids can win them; the slack covers rounding.
            limit = np.partition(near, last, axis=1)[:, last, None]
            row, col = np.nonzero(near <= limit + 1e-12 * (own + squares.max()))
            score = np.sqrt(((others[col] - mine[row]) ** 2).sum(axis=1))
            found.append(pd.DataFrame({"query": block["query"].to_numpy()[row], "ids": ids[col], "score": score}))
    best = pd.concat(found[1:] or found).explode("ids").rename(columns={"ids": "vec_id"})
    best = best.astype({"query": "int64", "vec_id": "int64", "score": "float64"})
    return best.sort_values(["query", "score", "vec_id"]).groupby("query").head(k + 1)[["query", "vec_id", "score"]]


def window_reach(placed: DataFrame, k: int, recall: float) -> int:
    """Ranges to either side of its own that a query must visit on all curves to find ``recall`` of its neighbours.

    Measured on at most ``SAMPLE_QUERIES`` queries against every vector.
    """
    once = placed.where("curve = 0")
    sample = (once.where("query IS NOT NULL").select("query", F.col("vector").alias("asked"))
              .orderBy(F.xxhash64("query"), "query").limit(SAMPLE_QUERIES).toPandas())
    if sample.empty:
        return 0

    def nearest(frames):
        for frame in frames:
            yield compare(frame, sample, k)

    order = Window.partitionBy("query").orderBy("score", "vec_id")
    # Equal vectors share every range, so they say nothing about the width.
    true = (once.select("ids", "vector").mapInPandas(nearest, "query long, vec_id long, score double")
            .where("score > 0").withColumn("n", F.row_number().over(order)).where(F.col("n") <= k))
    asked = (placed.where(F.col("query").isin(sample["query"].tolist()))
             .select("query", "curve", F.col("range").alias("own")))
    away = (placed.select(F.get("ids", F.lit(0)).alias("vec_id"), "curve", "range").join(F.broadcast(true), "vec_id")
            .join(F.broadcast(asked), ["query", "curve"]).groupBy("query", "vec_id")
            .agg(F.min(F.abs(F.col("range") - F.col("own"))).alias("away")))
    needed = sorted(row["away"] for row in away.select("away").collect())
    return needed[math.ceil(recall * len(needed)) - 1] if needed else 0


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, k: int = 10, curves: int = CURVES,
                       recall: float = RECALL, range_rows: int = RANGE_ROWS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score: each query's ``k`` nearest found.

    Score is the Euclidean distance in double precision; ties go to the smaller
    id. ``is_query`` picks the queries by their row; candidates are all rows but
    the query's own. Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do null ids; repeated rows count once, and
    vectors compare only with those of their length. Fewer than ``k`` rows come
    back only if a length has no more vectors, or none in the visited ranges.
    An empty table gives an empty result. ``recall`` is the share of true
    neighbours to aim at, and ``range_rows`` the vectors in one key range.
    """
    ship_package(vectors.sparkSession)
    rows = stored(vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"),
                                 F.coalesce(is_query, F.lit(False)).alias("is_query"))
                  .where(_usable("vector") & F.col("vec_id").isNotNull()).groupBy("vec_id", "vector")
                  .agg(F.max("is_query").alias("is_query")), "vectors")
    # Of equal vectors, only the k + 1 smallest ids can be among k nearest others.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    ids = (rows.withColumn("n", place).where(F.col("n") <= k + 1)
           .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    queries = rows.where("is_query").groupBy("vector").agg(F.min("vec_id").alias("query"))
    distinct = stored(ids.join(queries, "vector", "left").withColumn("dim", F.size("vector")), "distinct-vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    scales = distinct.groupBy("dim").agg(F.sqrt(F.avg(length)).alias("scale"))

    @F.pandas_udf("array<long>")
    def keys_of(vector: pd.Series, scale: pd.Series) -> pd.Series:
        found = [None] * len(vector)
        for dim in {len(v) for v in vector}:
            at = [i for i, v in enumerate(vector) if len(v) == dim]
            stacked = np.stack([vector.iloc[i] for i in at]).astype(np.float64)
            for i, keys in zip(at, curve_keys(stacked, float(scale.iloc[at[0]]), curves)):
                found[i] = keys
        return pd.Series(found)

    per_curve = max(1, round(distinct.count() / range_rows))
    placed = stored(distinct.join(scales, "dim")
                    .select("ids", "query", "vector", "dim", F.posexplode(keys_of("vector", "scale")).alias("curve", "key"))
                    .repartitionByRange(per_curve * curves, "dim", "curve", "key", F.xxhash64("vector"))
                    .select("ids", "query", "vector", "dim", "curve", F.spark_partition_id().alias("range")), "curves")
    reach = window_reach(placed, k, recall) if per_curve > curves else per_curve
    visitors = placed.where(F.col("query").isNotNull()).withColumnRenamed("vector", "asked")
    if curves * (2 * reach + 1) < per_curve:
        around = F.sequence(F.col("range") - reach, F.col("range") + reach)
        visits = visitors.select("query", "asked", F.explode(around).alias("range"))
        most = range_rows * (2 * reach + 1)
    else:
        placed, visitors = placed.where("curve = 0"), visitors.where("curve = 0")
        visits = (visitors.select("query", "asked", "dim").join(placed.select("dim", "range").distinct(), "dim")
                  .drop("dim"))
        most = visitors.count()
    # A range with many visitors is copied, and each copy meets a part of them.
    parts = math.ceil(max(1, most) / VISITORS)
    visits = visits.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)))
    copies = placed.select("ids", "vector", "range", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))
                           .alias("part"))

    def rank(candidates: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        # The range where one curve ends and the next begins may hold both copies of a vector.
        return compare(candidates[~candidates["ids"].str[0].duplicated()], visitors.drop_duplicates("query"), k)

    near = (copies.groupBy("range", "part").cogroup(visits.groupBy("range", "part"))
            .applyInPandas(rank, "query long, vec_id long, score double").distinct())
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    merged = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n")
    asked = (rows.where("is_query").select(F.col("vec_id").alias("query_id"), "vector")
             .join(queries, "vector").select("query_id", "query"))
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asked.join(merged, "query").where(F.col("query_id") != F.col("vec_id"))
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
