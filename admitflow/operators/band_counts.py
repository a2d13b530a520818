"""What a band of ranks holds: programmes, schools and better-ranked programmes, counted without pairs.

A school counts in a band once, at its first programme there: the one whose
previous programme of the same school lies before the band. That makes the
number of schools a count of points below two limits, read off sorted arrays.

The rank axis is cut into ranges of bounded size; a request asks each range its
band touches and the answers add up. A range with very many requests is copied
to several tasks that share them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.operators.cohort import MATCH_KEYS, keyed_requests, ranked_pool
from admitflow.operators.rank_ranges import RANGE_ROWS, range_ends, range_of
from admitflow.session import ship_package

REQUESTS_A_TASK = 200_000
COUNTS = ("programmes", "schools", "better")


def below_both(values: np.ndarray, first: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each query, how many of the first ``first`` values are below ``limit``.

    The first n values are blocks of falling sizes, one for each bit of n. Per
    size, all blocks are sorted side by side, so one search serves all queries.
    """
    order = np.unique(np.concatenate([values, limit]))
    value, limit = np.searchsorted(order, values), np.searchsorted(order, limit)
    found = np.zeros(len(first), np.int64)
    for bit in range(int(len(values)).bit_length()):
        block = np.arange(len(values)) >> bit
        held = np.sort(block * (len(order) + 1) + value)
        asked = first >> bit & 1 == 1
        start = (first[asked] >> bit) - 1
        found[asked] += np.searchsorted(held, start * (len(order) + 1) + limit[asked]) - (start << bit)
    return found


def _count(requests: pd.DataFrame, programmes: pd.DataFrame) -> pd.DataFrame:
    programmes = programmes.sort_values("prior_rank")
    ranks, before = (programmes[c].to_numpy(np.float64) for c in ("prior_rank", "before"))
    best, worst, own = (requests[c].to_numpy(np.float64) for c in ("best_rank", "worst_rank", "student_rank"))
    start, end = np.searchsorted(ranks, best, "left"), np.searchsorted(ranks, worst, "right")
    schools = below_both(before, end, best) - below_both(before, start, best)
    better = np.maximum(np.minimum(np.searchsorted(ranks, own, "left"), end) - start, 0)
    return pd.DataFrame({"request_id": requests["request_id"], "programmes": end - start, "schools": schools,
                         "better": np.where(np.isnan(own), 0, better)})


def count_in_bands(applicants: DataFrame, pool: DataFrame, range_rows: int = RANGE_ROWS,
                   requests_a_task: int = REQUESTS_A_TASK) -> DataFrame:
    """One row per request: request_id, student_rank, programmes, schools, better.

    ``programmes`` counts the pool rows in the request's band, repeats included,
    ``schools`` their distinct school codes, and ``better`` those with a smaller
    rank than the student's own. All are 0 if nothing matches.
    """
    ship_package(applicants.sparkSession)
    points = ranked_pool(pool).where(F.col("track_key").isNotNull() & F.col("prior_rank").isNotNull())
    ends, _ = range_ends(points.select(*MATCH_KEYS, F.col("prior_rank").alias("rank")), MATCH_KEYS, range_rows)
    same_school = Window.partitionBy(*MATCH_KEYS, "school_code").orderBy("prior_rank", "pool_row_id")
    # A school's first programme has none before it; rows without a code never count as a school.
    before = F.when(F.col("school_code").isNull(), F.lit(float("inf"))).otherwise(
        F.coalesce(F.lag("prior_rank").over(same_school), F.lit(float("-inf"))))
    points = (points.select(*MATCH_KEYS, "prior_rank", before.alias("before")).join(ends, list(MATCH_KEYS))
              .select(*MATCH_KEYS, range_of("prior_rank").alias("place"), "prior_rank", "before"))
    asked = (keyed_requests(applicants).where(F.col("best_rank") <= F.col("worst_rank"))
             .select(*MATCH_KEYS, "request_id", "best_rank", "worst_rank", "student_rank").join(ends, list(MATCH_KEYS))
             .withColumn("place", F.explode(F.sequence(range_of("best_rank"), range_of("worst_rank")))).drop("ends"))

    place = [*MATCH_KEYS, "place"]
    tasks = asked.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / requests_a_task).cast("int").alias("tasks"))
    shared = asked.join(tasks, place).withColumn("part", F.pmod(F.xxhash64("request_id"), "tasks").cast("int")).drop("tasks")
    copied = points.join(tasks, place).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks")
    group = [*place, "part"]
    answers = (shared.groupBy(*group).cogroup(copied.groupBy(*group))
               .applyInPandas(_count, "request_id long, programmes long, schools long, better long")
               .groupBy("request_id").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    return (applicants.select("request_id", "student_rank").join(answers, "request_id", "left")
            .select("request_id", "student_rank", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS]))


def applicant_band_counts(applicants: DataFrame, pool: DataFrame) -> DataFrame:
    """Per request: matching pool rows (repeats counted) and distinct school codes."""
    return count_in_bands(applicants, pool).select("request_id", "programmes", "schools")


def band_position_split(applicants: DataFrame, pool: DataFrame) -> DataFrame:
    """Per request: band matches that are a reach and those that are safe.

    A match is a reach when its last-year cutoff rank is better (smaller) than
    the student's own rank, safe otherwise. Requests without matches get 0 and
    0; a request without an own rank gets nulls.
    """
    own = F.col("student_rank").isNotNull()
    return count_in_bands(applicants, pool).select(
        "request_id", F.when(own, F.col("better")).alias("reach"),
        F.when(own, F.col("programmes") - F.col("better")).alias("safety"))
