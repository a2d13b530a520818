"""Applicant requests matched against the programme pool by rank band.

A request asks for programmes whose last-year cutoff rank lies in
``best_rank <= prior_rank <= worst_rank`` (a smaller rank is better), within
the request's region, exam year and track. One student's request is the
single-student shortlist; a table of requests is the cohort version, which the
range join in ``ranges.band_join`` serves without a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.functions.numbers import coerce_rank
from admitflow.functions.tracks import request_track
from admitflow.operators.coverage import covering_counts
from admitflow.operators.ranges import band_join
from admitflow.operators.windows import WINDOW, share_windows

MATCH_KEYS = ("region", "exam_year", "track_key")
# Band joins size their rank buckets per region, year and track from the
# requests' median band width (see ranges.band_join).
BAND_BUCKETS = None
# Rank buckets of the coverage sweep (a window runs over one bucket's values),
# and of band joins over a stream of requests, which cannot aggregate their own
# band widths first; about a third of a typical band.
RANK_BUCKET_WIDTH = 4096


def shortlist_order() -> list:
    """Shortlist order: major name by code point with nulls last, then rank, then id."""
    return [F.col("major_name").asc_nulls_last(), F.col("prior_rank").asc(), F.col("pool_row_id").asc()]


def ranked_pool(pool: DataFrame) -> DataFrame:
    """Pool rows with ``track_key`` (normalised track) and numeric ``prior_rank``."""
    return (pool.withColumn("track_key", request_track("track"))
            .withColumn("prior_rank", coerce_rank("prior_rank_raw")))


def keyed_requests(applicants: DataFrame) -> DataFrame:
    """Requests with ``track_key``; invalid tracks get null and match nothing."""
    return applicants.withColumn("track_key", request_track("track"))


def latest_requests(applicants: DataFrame) -> DataFrame:
    """Each student's latest request: greatest submitted_at, ties to greatest request_id.

    A max_by aggregate rather than a window, so partial aggregation runs before
    the shuffle and a student with many requests costs no more than one.
    """
    cols = applicants.columns
    return (applicants.groupBy("student_id")
            .agg(F.max_by(F.struct(*cols), F.struct("submitted_at", "request_id")).alias("_r"))
            .select("_r.*"))


def band_matches(requests: DataFrame, pool: DataFrame, request_cols=("request_id",),
                 pool_cols=("pool_row_id",), width: int | None = BAND_BUCKETS) -> DataFrame:
    """Every (request, pool row) pair whose rank lies in the request's band.

    ``requests`` need region, exam_year, track, best_rank and worst_rank;
    ``pool`` needs region, exam_year, track and prior_rank_raw. The result has
    the match keys, ``prior_rank`` and the requested columns of both sides.
    """
    req = keyed_requests(requests).select(*MATCH_KEYS, "best_rank", "worst_rank", *request_cols)
    pts = ranked_pool(pool).select(*MATCH_KEYS, "prior_rank", *pool_cols)
    return band_join(pts, req, MATCH_KEYS, "prior_rank", "best_rank", "worst_rank", width)


def cohort_band_join(applicants: DataFrame, pool: DataFrame,
                     width: int | None = BAND_BUCKETS) -> DataFrame:
    """One row per request and pool row in its band: request_id, pool_row_id, prior_rank."""
    return band_matches(applicants, pool, width=width).select("request_id", "pool_row_id", "prior_rank")


def latest_request_shortlist(applicants: DataFrame, pool: DataFrame) -> DataFrame:
    """Band matches of each student's latest request only."""
    needed = applicants.select("student_id", "request_id", "submitted_at", "region", "exam_year", "track",
                               "best_rank", "worst_rank")
    return (band_matches(latest_requests(needed), pool,
                         request_cols=("request_id", "student_id"))
            .select("student_id", "request_id", "pool_row_id", "prior_rank"))


def band_demand(applicants: DataFrame, pool: DataFrame) -> DataFrame:
    """Per pool row: how many students' latest bands contain its rank.

    Counted by a sweep over band edges (``coverage.covering_counts``), so the
    cost grows with requests plus programmes, not with the matching pairs.
    """
    bands = keyed_requests(latest_requests(applicants)).select(*MATCH_KEYS, "best_rank", "worst_rank")
    pts = ranked_pool(pool).select("pool_row_id", *MATCH_KEYS, "prior_rank")
    counted = covering_counts(pts, bands, MATCH_KEYS, "prior_rank", "best_rank", "worst_rank",
                              RANK_BUCKET_WIDTH, out="students")
    return counted.select("pool_row_id", "students")


def validate_requests(applicants: DataFrame) -> DataFrame:
    """Every request with ``valid`` and the first ``reason`` it cannot be shortlisted.

    Reasons in order: 'track' (null or unknown label), 'band_missing' (a null
    bound), 'band_reversed' (best_rank > worst_rank). A null own rank or name
    is not a fault.
    """
    reason = (F.when(request_track("track").isNull(), F.lit("track"))
              .when(F.col("best_rank").isNull() | F.col("worst_rank").isNull(), F.lit("band_missing"))
              .when(F.col("best_rank") > F.col("worst_rank"), F.lit("band_reversed")))
    return applicants.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def major_means(matches: DataFrame, by=()) -> DataFrame:
    """Mean rank and row count per major (null majors left out), numbered by mean.

    ``major_order`` counts from 1 by ``avg_rank``, ties by major name. Matches that
    already lie together by some of the ``by`` columns are not shuffled again.
    """
    by = list(by)
    means = (matches.where(F.col("major_name").isNotNull())
             .groupBy(*by, "major_name")
             .agg(F.avg("prior_rank").alias("avg_rank"), F.count(F.lit(1)).alias("programmes")))
    w = Window.partitionBy(*by).orderBy(F.col("avg_rank").asc(), F.col("major_name").asc())
    return means.withColumn("major_order", F.row_number().over(w))


def cohort_major_summary(applicants: DataFrame, pool: DataFrame) -> DataFrame:
    """Per request and major among its band matches: mean rank, count and order.

    Requests meet their programmes in shared windows, so that all matches of a
    request arise in one task and only requests and programmes are shuffled.
    """
    requests = keyed_requests(applicants).select(*MATCH_KEYS, "best_rank", "worst_rank", "request_id")
    programmes = (ranked_pool(pool).where(F.col("major_name").isNotNull())
                  .select(*MATCH_KEYS, "prior_rank", "major_name"))
    programmes, requests, tasks = share_windows(programmes, requests, MATCH_KEYS, "prior_rank", "best_rank", "worst_rank")
    requests = requests.select(WINDOW, "request_id", "best_rank", "worst_rank").repartition(tasks, WINDOW)
    programmes = programmes.select(WINDOW, "major_name", "prior_rank").repartition(tasks, WINDOW)
    matches = (requests.hint("merge").join(programmes, WINDOW)
               .where(F.col("prior_rank").between(F.col("best_rank"), F.col("worst_rank"))))
    return (major_means(matches, by=(WINDOW, "request_id"))
            .select("request_id", "major_name", "avg_rank", "programmes", "major_order"))
