"""Programme-pool queries: rank coercion, bands, per-major statistics, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.functions.tracks import validate_track
from admitflow.operators.cohort import major_means, ranked_pool, shortlist_order

# Defaults: a physics student looking at ranks 49,000 to 51,000.
DEFAULT_TRACK_LABEL = "理"
DEFAULT_RANK_FROM = 49000
DEFAULT_RANK_TO = 51000

POOL_GROUP = ("region", "exam_year", "track")


def coerce_ranks(pool: DataFrame) -> DataFrame:
    """pool_row_id and numeric prior_rank (null where the text is not a number)."""
    return ranked_pool(pool).select("pool_row_id", "prior_rank")


def rank_band(pool: DataFrame, rank_from=DEFAULT_RANK_FROM, rank_to=DEFAULT_RANK_TO) -> DataFrame:
    """Pool rows with rank_from <= prior_rank <= rank_to, any region, year or track."""
    ranked = ranked_pool(pool)
    return (ranked.where(F.col("prior_rank").between(F.lit(rank_from), F.lit(rank_to)))
            .select("pool_row_id", "prior_rank"))


def _valid_ranked(pool: DataFrame) -> DataFrame:
    """Rows with a valid track, a major and a rank; ``track`` becomes the normalised name."""
    return (ranked_pool(pool)
            .where(F.col("track_key").isNotNull() & F.col("major_name").isNotNull()
                   & F.col("prior_rank").isNotNull())
            .withColumn("track", F.col("track_key")).drop("track_key"))


def avg_rank_by_major(pool: DataFrame) -> DataFrame:
    """Mean rank and row count per region, year, track and major."""
    return (_valid_ranked(pool).groupBy(*POOL_GROUP, "major_name")
            .agg(F.avg("prior_rank").alias("avg_rank"), F.count(F.lit(1)).alias("programmes")))


def top_programmes_per_major(pool: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-ranked programmes per region, year, track and major.

    ``row_number() <= k`` is planned as a group limit that also runs before the
    shuffle, so a large group sends only its top rows across the network.
    """
    w = Window.partitionBy(*POOL_GROUP, "major_name").orderBy("prior_rank", "pool_row_id")
    return (_valid_ranked(pool).withColumn("place", F.row_number().over(w))
            .where(F.col("place") <= k)
            .select("pool_row_id", *POOL_GROUP, "major_name", "prior_rank", "place"))


def approx_rank_quantiles(pool: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th rank percentiles per region, year and track.

    ``percentile_approx`` keeps a mergeable sketch per group; ``accuracy`` of
    10,000 bounds the rank error by n / 10,000.
    """
    ranked = (ranked_pool(pool)
              .where(F.col("track_key").isNotNull() & F.col("prior_rank").isNotNull())
              .withColumn("track", F.col("track_key")))
    q = F.percentile_approx("prior_rank", [0.1, 0.5, 0.9], accuracy)
    return (ranked.groupBy(*POOL_GROUP).agg(q.alias("_q"))
            .select(*POOL_GROUP, F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def student_shortlist(pool: DataFrame, region: str, exam_year: int,
                      track_label: str = DEFAULT_TRACK_LABEL, rank_from=DEFAULT_RANK_FROM,
                      rank_to=DEFAULT_RANK_TO) -> DataFrame:
    """One student's shortlist: pool rows of the region, year and track inside the band.

    An unknown track label raises. Every stored pool column is kept, with
    prior_rank numeric, and ``list_position`` numbers the rows in shortlist
    order (major, rank, id). The shortlist is one student's, so its single
    ordering window is bounded by the band.
    """
    track = validate_track(track_label)
    rows = (ranked_pool(pool)
            .where((F.col("region") == F.lit(region)) & (F.col("exam_year") == F.lit(exam_year))
                   & (F.col("track_key") == F.lit(track))
                   & F.col("prior_rank").between(F.lit(rank_from), F.lit(rank_to))))
    w = Window.orderBy(*shortlist_order())
    return (rows.withColumn("list_position", F.row_number().over(w))
            .select("pool_row_id", "region", "exam_year", "track", "school_code", "school_name",
                    "major_code", "major_name", "prior_rank", "seats", "tuition", "list_position"))


def shortlist_major_summary(shortlist: DataFrame) -> DataFrame:
    """Mean rank per major of one shortlist, numbered by that mean."""
    return major_means(shortlist).select("major_name", "avg_rank", "programmes", "major_order")
