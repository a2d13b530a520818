"""Simulated admission: who gets which seat when better-ranked students choose first.

All students prefer programmes in the same order, best last-year rank first,
and all programmes prefer students in the same order, best own rank first. So
the outcome of students choosing one after another is also reached by parallel
rounds of deferred acceptance: students propose, programmes keep the best up to
their seats, and the others move on.

The rank axis of each region, year and track is cut into ranges of bounded
size. A student proposes to the first range of their band; the range seats whom
it can, one task each, and everyone else goes on to the next range in the next
round, where they may push out worse-ranked students. A range is settled at the
latest once all ranges before it are, so there are never more rounds than ranges.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.operators.cohort import MATCH_KEYS, keyed_requests, latest_requests, ranked_pool
from admitflow.operators.rank_ranges import RANGE_ROWS, range_ends, range_of
from admitflow.session import ship_package
from admitflow.sinks.tables import stored_once

PLACE = (*MATCH_KEYS, "place")
TAKEN = "student_id long, pool_row_id long, prior_rank double"


def seat_students(students: pd.DataFrame, programmes: pd.DataFrame) -> pd.DataFrame:
    """Students in order of rank each take the best programme of their band that has a seat left."""
    students = students.sort_values(["student_rank", "request_id"])
    programmes = programmes.sort_values(["prior_rank", "pool_row_id"])
    ranks, ids, left = (programmes[c].to_numpy() for c in ("prior_rank", "pool_row_id", "seats"))
    left = left.tolist()
    first = np.searchsorted(ranks, students["best_rank"].to_numpy(np.float64), "left").tolist()
    end = np.searchsorted(ranks, students["worst_rank"].to_numpy(np.float64), "right").tolist()
    onward = list(range(len(left) + 1))     # from a full programme towards the next one with a seat
    seated, places = [], []
    for student, place, stop in zip(students["student_id"].tolist(), first, end):
        passed = []
        while onward[place] != place:
            passed.append(place)
            place = onward[place]
        for p in passed:
            onward[p] = place
        if place < stop:
            seated.append(student)
            places.append(place)
            left[place] -= 1
            if not left[place]:
                onward[place] = place + 1
    return pd.DataFrame({"student_id": seated, "pool_row_id": ids[places], "prior_rank": ranks[places]})


def simulate_admission(applicants: DataFrame, pool: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """One row per student: student_id, request_id, pool_row_id, prior_rank.

    A student's latest request counts. Within a region, year and track,
    students choose in order of their own rank (then request_id); each takes
    the programme with the best last-year rank (then the smallest id) in their
    band that has a seat left. Programme and rank are null for students who get
    no seat, have no own rank or ask for nothing valid.
    """
    ship_package(applicants.sparkSession)
    latest = keyed_requests(latest_requests(applicants))
    requests = stored_once(
        latest.where(F.col("track_key").isNotNull() & F.col("student_rank").isNotNull()
                     & (F.col("best_rank") <= F.col("worst_rank")))
        .select(*MATCH_KEYS, "student_id", "request_id", "student_rank", "best_rank", "worst_rank"), "admission-requests")
    programmes = (ranked_pool(pool).where(F.col("track_key").isNotNull() & F.col("prior_rank").isNotNull() & (F.col("seats") > 0))
                  .select(*MATCH_KEYS, "pool_row_id", "prior_rank", "seats"))
    ranks = programmes.select(*MATCH_KEYS, F.col("prior_rank").alias("rank")).unionByName(
        requests.select(*MATCH_KEYS, F.explode(F.expr("array(double(best_rank), double(worst_rank))")).alias("rank")))
    ends, ranges = range_ends(ranks, MATCH_KEYS, range_rows)
    ends = stored_once(ends, "admission-ranges")
    programmes = stored_once(programmes.join(ends, list(MATCH_KEYS)).withColumn("place", range_of("prior_rank"))
                             .drop("ends"), "admission-programmes")
    moving = (requests.join(ends, list(MATCH_KEYS))
              .withColumns({"place": range_of("best_rank"), "first": range_of("best_rank"), "last": range_of("worst_rank")})
              .drop("ends"))
    most_seats = programmes.groupBy(*PLACE).agg(F.sum("seats").alias("s")).agg(F.max("s")).first()[0] or 0
    seated = None
    while True:
        asked = moving.select(*PLACE).distinct()
        crowd = moving if seated is None else moving.unionByName(
            seated.join(asked, list(PLACE), "left_semi").select(*moving.columns))
        entering = crowd
        if ranges > 2:
            # Those who would take any seat of a range need one each: only as many as it has can get in.
            anywhere = (F.col("first") < F.col("place")) & (F.col("place") < F.col("last"))
            order = Window.partitionBy(*PLACE).orderBy("student_rank", "request_id")
            entering = crowd.where(~anywhere).unionByName(
                crowd.where(anywhere).withColumn("_nth", F.row_number().over(order))
                .where(F.col("_nth") <= most_seats).drop("_nth"))
        taken = (entering.groupBy(*PLACE).cogroup(programmes.join(asked, list(PLACE), "left_semi").groupBy(*PLACE))
                 .applyInPandas(seat_students, TAKEN))
        outcome = stored_once(crowd.join(taken, "student_id", "left"), "admission-round")
        now = outcome.where(F.col("pool_row_id").isNotNull())
        seated = now if seated is None else stored_once(
            seated.join(asked, list(PLACE), "left_anti").unionByName(now), "admission-seated")
        moving = (outcome.where(F.col("pool_row_id").isNull() & (F.col("place") < F.col("last")))
                  .withColumn("place", F.col("place") + 1).drop("pool_row_id", "prior_rank"))
        if moving.isEmpty():
            break
    return (latest.select("student_id", "request_id")
            .join(seated.select("student_id", "pool_row_id", "prior_rank"), "student_id", "left")
            .select("student_id", "request_id", "pool_row_id", "prior_rank"))
