"""This year's enrolment plan: filtering, track split, school and cutoff enrichment.

Joins are plain equi-joins left to adaptive execution: the directory and the
rank sheets are small and become broadcasts once measured, and the cutoff join
falls back to a sort-merge join with skew splitting when it is not. One school
code holds a tenth of all plan lines, which skew splitting absorbs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.functions.labels import fee_label
from admitflow.functions.text import strip_brackets, trim_ws
from admitflow.functions.tracks import plan_tracks, sheet_track

# Open places (非定向) in the undergraduate batch (本科批), matched exactly.
OPEN_PLACES = "非定向"
UNDERGRADUATE_BATCH = "本科批"

# Second subjects, of which a student takes two, and how a plan line names what it asks for.
SECOND_SUBJECTS = ("化学", "生物", "思想政治", "地理")
NO_CONDITION, ALL_OF, ANY_OF = "不限", "和", "或"

PREPARED_COLUMNS = (
    "plan_row_id", "track", "region", "exam_year", "school_code", "school_name", "major_code",
    "major_name", "note", "elective", "seats", "fee_label", "province", "city", "tier",
)
ENRICHED_COLUMNS = PREPARED_COLUMNS + ("cutoff_score", "prior_rank")


def eligible_plans(plans: DataFrame, plan_kind: str = OPEN_PLACES,
                   batch: str = UNDERGRADUATE_BATCH) -> DataFrame:
    """Plan lines of the given kind and batch, compared exactly and untrimmed."""
    return plans.where((F.col("plan_kind") == F.lit(plan_kind)) & (F.col("batch") == F.lit(batch)))


def split_tracks(plans: DataFrame) -> DataFrame:
    """One row per plan line and each track its label names (both, one or none)."""
    return plans.withColumn("track", F.explode(plan_tracks("track_label")))


def with_bare_name(plans: DataFrame) -> DataFrame:
    return plans.withColumn("bare_name", strip_brackets("school_name"))


def join_school(plans: DataFrame, directory: DataFrame) -> DataFrame:
    """Add directory province, city and tier by the plan's bracket-free name.

    Only the plan side loses its brackets: a bracketed directory name never
    matches. Directory names are unique, so no plan row is multiplied.
    """
    d = directory.select(F.col("school_name").alias("bare_name"), "province", "city", "tier")
    return with_bare_name(plans).join(d, "bare_name", "left")


def prepare_plans(plans: DataFrame, directory: DataFrame) -> DataFrame:
    """Eligible plan lines per track with fee label and school attributes.

    An empty tier becomes null here, as it would after a workbook round trip.
    """
    rows = split_tracks(eligible_plans(plans)).withColumn("fee_label", fee_label())
    joined = join_school(rows, directory).withColumn("tier", F.nullif("tier", F.lit("")))
    return joined.select(*PREPARED_COLUMNS)


def keyed_cutoffs(cutoffs: DataFrame) -> DataFrame:
    """Cutoff rows with a normalised track (invalid ones dropped), keyed by the next year.

    A plan of year Y uses cutoffs of year Y - 1, so ``plan_year`` is exam_year + 1.
    """
    return (cutoffs.withColumn("track", sheet_track("track")).where(F.col("track").isNotNull())
            .withColumn("plan_year", F.col("exam_year") + 1))


def keyed_sheet_lines(sheets: DataFrame) -> DataFrame:
    """Raw rank-sheet lines with a normalised track; repeats kept (they multiply rows)."""
    return (sheets.withColumn("track", sheet_track("track"))
            .where(F.col("track").isNotNull() & F.col("score").isNotNull()))


def _left_join(left: DataFrame, right: DataFrame, keys, null_safe: bool) -> DataFrame:
    """Left equi-join on ``keys``; with ``null_safe`` a null key matches a null key.

    Null-safe equality still plans a hash or sort-merge join.
    """
    if not null_safe:
        return left.join(right, list(keys), "left")
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def join_cutoff(plans_by_track: DataFrame, cutoffs: DataFrame, null_safe: bool = False) -> DataFrame:
    """Left join of plan lines per track with last year's cutoff rows by exact names.

    Nulls never match unless ``null_safe``, which matches a missing name with a
    missing name as a spreadsheet merge would.
    """
    c = keyed_cutoffs(cutoffs).select(
        "region", "track", F.col("plan_year").alias("exam_year"), "school_name", "major_name",
        "cutoff_score")
    return _left_join(plans_by_track, c, ["region", "track", "exam_year", "school_name", "major_name"],
                      null_safe)


def join_rank(cutoffs: DataFrame, sheets: DataFrame) -> DataFrame:
    """Cutoff rows with the listed rank (cumulative) of exactly their score.

    Not a nearest-score lookup: an unlisted or null score, or an invalid track,
    gives a null rank. Repeated sheet lines multiply rows.
    """
    c = cutoffs.withColumn("track", sheet_track("track"))
    s = keyed_sheet_lines(sheets).select("region", "exam_year", "track",
                                         F.col("score").alias("cutoff_score"),
                                         F.col("cumulative").alias("prior_rank"))
    return (c.join(s, ["region", "exam_year", "track", "cutoff_score"], "left")
            .select("region", "exam_year", "track", "school_name", "major_name", "cutoff_score",
                    "prior_rank"))


def enrich_plans(prepared: DataFrame, cutoffs: DataFrame, sheets: DataFrame,
                 null_safe: bool = False) -> DataFrame:
    """Prepared plan rows with last year's cutoff score and its listed rank.

    Every prepared row survives (left joins); repeated matches multiply rows
    and nothing is de-duplicated. ``null_safe`` lets null keys match null keys
    (a plan without a cutoff then takes a sheet line without a score).
    """
    with_score = join_cutoff(prepared, cutoffs, null_safe)
    lines = sheets.withColumn("track", sheet_track("track")).where(F.col("track").isNotNull())
    if not null_safe:
        lines = lines.where(F.col("score").isNotNull())
    s = lines.select("region", "track", (F.col("exam_year") + 1).alias("exam_year"),
                     F.col("score").alias("cutoff_score"), F.col("cumulative").alias("prior_rank"))
    return (_left_join(with_score, s, ["region", "track", "exam_year", "cutoff_score"], null_safe)
            .select(*ENRICHED_COLUMNS))


def unmatched_schools(plans: DataFrame, directory: DataFrame) -> DataFrame:
    """Bare plan school names that no directory name equals, with their plan line count."""
    rows = with_bare_name(eligible_plans(plans).where(F.col("school_name").isNotNull()))
    names = directory.select(F.col("school_name").alias("bare_name"))
    return (rows.join(names, "bare_name", "left_anti")
            .groupBy("bare_name").agg(F.count(F.lit(1)).alias("plan_lines")))


def new_programmes(plans: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Eligible programmes per track with no cutoff row of the year before."""
    key = ["region", "exam_year", "track", "school_name", "major_name"]
    rows = (split_tracks(eligible_plans(plans))
            .where(F.col("school_name").isNotNull() & F.col("major_name").isNotNull())
            .groupBy(*key).agg(F.count(F.lit(1)).alias("plan_lines")))
    prior = keyed_cutoffs(cutoffs).select("region", F.col("plan_year").alias("exam_year"), "track",
                                          "school_name", "major_name")
    return rows.join(prior, key, "left_anti").select(*key, "plan_lines")


def _sum_or_null(c: str) -> F.Column:
    # sum() already ignores nulls and is null when every value is null.
    return F.sum(c)


def seats_by_school(plans: DataFrame) -> DataFrame:
    """Plan lines and seats per region, year, track and school code."""
    rows = split_tracks(eligible_plans(plans)).where(F.col("school_code").isNotNull())
    return (rows.groupBy("region", "exam_year", "track", "school_code")
            .agg(F.count(F.lit(1)).alias("plan_lines"), _sum_or_null("seats").alias("seats")))


def seat_changes(plans: DataFrame) -> DataFrame:
    """Each programme's seats against the year before, per region and track."""
    prog = ["region", "track", "school_code", "major_code"]
    rows = (split_tracks(eligible_plans(plans))
            .where(F.col("school_code").isNotNull() & F.col("major_code").isNotNull())
            .groupBy(*prog, "exam_year").agg(_sum_or_null("seats").alias("seats")))
    prior = rows.select(*prog, (F.col("exam_year") + 1).alias("exam_year"),
                        F.col("seats").alias("prior_seats"))
    return (rows.join(prior, prog + ["exam_year"], "inner")
            .select(*prog, "exam_year", "seats", "prior_seats",
                    (F.col("seats") - F.col("prior_seats")).alias("seat_change")))


def tier_rank_summary(enriched: DataFrame) -> DataFrame:
    """Per region, year, track and school tier: ranked plan rows and their rank range.

    Rows without a last-year rank are left out; schools without a tier (or not
    in the directory) form the null tier.
    """
    return (enriched.where(F.col("prior_rank").isNotNull())
            .groupBy("region", "exam_year", "track", "tier")
            .agg(F.count(F.lit(1)).alias("plan_rows"), F.min("prior_rank").alias("best_rank"),
                 F.avg("prior_rank").alias("avg_rank"), F.max("prior_rank").alias("worst_rank")))


def tier_cutoff_bands(enriched: DataFrame) -> DataFrame:
    """Per region, year, track and tier: the ranks that 10% and 90% of its rows do not exceed.

    Both are ranks that occur in the group. Schools without a tier form the null tier.
    """
    def at(share: float) -> F.Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY prior_rank)").cast("bigint")

    return (enriched.where(F.col("prior_rank").isNotNull())
            .groupBy("region", "exam_year", "track", "tier").agg(at(0.1).alias("p10"), at(0.9).alias("p90")))


def plan_line_duplicates(plans: DataFrame) -> DataFrame:
    """Lines equal to the line before in their file in all but id and row number."""
    content = F.struct(*[c for c in plans.columns if c not in ("plan_row_id", "row_no")])
    lines = Window.partitionBy("source_file").orderBy("row_no", "plan_row_id")
    return (plans.select("plan_row_id", "source_file", "row_no", content.alias("_line"))
            .withColumn("_before", F.lag("_line").over(lines))
            .withColumn("repeated_row_id", F.lag("plan_row_id").over(lines))
            .where(F.col("_line") == F.col("_before"))
            .select("plan_row_id", "source_file", "row_no", "repeated_row_id"))


def subject_mask(parts) -> F.Column:
    """The subjects in an array as bits; null if any part is not a second subject."""
    bit = F.create_map(*[F.lit(x) for i, s in enumerate(SECOND_SUBJECTS) for x in (s, 1 << i)])
    return F.aggregate(parts, F.lit(0), lambda mask, part: mask.bitwiseOR(F.try_element_at(bit, part)))


def elective_coverage(plans: DataFrame) -> DataFrame:
    """Lines and seats of the prepared plan open to each pair of second subjects.

    Per region, year, track and pair. A line may ask for nothing (不限), for one
    subject, for several together (和) or for any of several (或); lines with a
    missing or other condition are open to nobody but count in the total, of
    which ``open_share`` is a part. Conditions become bit masks, so one pass
    tests every line against all pairs.
    """
    asked = trim_ws("elective")
    together, either = (subject_mask(F.split(asked, joint)) for joint in (ALL_OF, ANY_OF))
    rows = split_tracks(eligible_plans(plans)).select(
        "region", "exam_year", "track", F.coalesce("seats", F.lit(0)).alias("seats"),
        (asked == NO_CONDITION).alias("free"), together.alias("together"), either.alias("either"))

    counts, pairs = [], []
    for i, (a, b) in enumerate(combinations(range(len(SECOND_SUBJECTS)), 2)):
        pair = 1 << a | 1 << b
        is_open = (F.col("free") | (F.col("together").bitwiseOR(F.lit(pair)) == pair)
                   | (F.col("either").bitwiseAND(F.lit(pair)) != 0))
        counts += [F.count_if(is_open).alias(f"lines{i}"),
                   F.sum(F.when(is_open, F.col("seats")).otherwise(0)).alias(f"seats{i}")]
        pairs.append(F.struct(F.lit(SECOND_SUBJECTS[a]).alias("subject_a"), F.lit(SECOND_SUBJECTS[b]).alias("subject_b"),
                              F.col(f"lines{i}").alias("open_lines"), F.col(f"seats{i}").alias("open_seats")))
    return (rows.groupBy("region", "exam_year", "track").agg(F.count(F.lit(1)).alias("lines"), *counts)
            .select("region", "exam_year", "track", "lines", F.explode(F.array(*pairs)).alias("pair"))
            .select("region", "exam_year", "track", "pair.*", (F.col("pair.open_lines") / F.col("lines")).alias("open_share")))


def school_seat_shares(plans: DataFrame) -> DataFrame:
    """Seats per region, year, track and school code, and their share of all schools' seats there.

    Schools are summed first, so the totals are over one row per school. Rows
    without a code form one group; the share is null where there are no seats.
    """
    schools = (split_tracks(eligible_plans(plans)).groupBy("region", "exam_year", "track", "school_code")
               .agg(F.coalesce(F.sum("seats"), F.lit(0)).alias("seats")))
    total = F.sum("seats").over(Window.partitionBy("region", "exam_year", "track"))
    return schools.withColumn("share", F.try_divide(F.col("seats"), total))
