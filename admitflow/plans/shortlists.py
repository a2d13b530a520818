"""Shortlist jobs: one student's band, cohorts of requests, exports and reports."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.functions.labels import export_file_name
from admitflow.functions.tracks import request_track, validate_track
from admitflow.operators import band_counts as bc
from admitflow.operators import cohort as c
from admitflow.operators import pool as pl
from admitflow.operators.admission import simulate_admission
from admitflow.operators.ranges import band_join
from admitflow.operators.reports import html_documents
from admitflow.operators.row_groups import BandRows
from admitflow.plans.catalog import _enriched, _prepared
from admitflow.schemas import read_table
from admitflow.session import shared_dir
from admitflow.sinks.files import write_shortlist_files, write_workbooks
from admitflow.sinks.tables import replace_table, stored_once

# Columns of a shortlist as exported to workbooks and reports.
EXPORT_COLUMNS = ("pool_row_id", "region", "exam_year", "track", "school_code", "school_name",
                  "major_code", "major_name", "prior_rank", "seats", "tuition")
DEFAULT_STUDENT = ""
DEFAULT_YEAR = 2023


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or shared_dir(spark, name)


def _pool(spark, root):
    return read_table(spark, root, "pool_rows")


def _applicants(spark, root):
    return read_table(spark, root, "applicants")


# --- pool-only queries ------------------------------------------------------

def coerce_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every pool row's last-year rank as a number (null where the text is not one)."""
    return pl.coerce_ranks(_pool(spark, root))


def rank_band(spark: SparkSession, root: str, rank_from=pl.DEFAULT_RANK_FROM,
              rank_to=pl.DEFAULT_RANK_TO) -> DataFrame:
    """Pool rows whose last-year rank lies inside the band, both ends included."""
    return pl.rank_band(_pool(spark, root), rank_from, rank_to)


def avg_rank_by_major(spark: SparkSession, root: str) -> DataFrame:
    """Mean last-year rank and row count per region, year, track and major."""
    return pl.avg_rank_by_major(_pool(spark, root))


def top_programmes_per_major(spark: SparkSession, root: str) -> DataFrame:
    """The three best-ranked programmes per region, year, track and major."""
    return pl.top_programmes_per_major(_pool(spark, root))


def approx_rank_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of last-year ranks per region, year and track."""
    return pl.approx_rank_quantiles(_pool(spark, root))


def _first_region(pool: DataFrame) -> str:
    """The first region of the pool by code point; '' if the pool is empty."""
    return pool.agg(F.min("region")).first()[0] or ""


def student_shortlist(spark: SparkSession, root: str, region: str | None = None,
                      exam_year: int = DEFAULT_YEAR, track_label: str = pl.DEFAULT_TRACK_LABEL,
                      rank_from=pl.DEFAULT_RANK_FROM, rank_to=pl.DEFAULT_RANK_TO,
                      student_name: str = DEFAULT_STUDENT,
                      out_dir: str | None = None) -> DataFrame:
    """One student's sorted shortlist, exported as a workbook with its major summary.

    Without a region, the pool's first one is used. The workbook is named after
    the year, track and student and replaces any earlier one of that name; the
    per-major summary is published beside it.
    """
    pool = _pool(spark, root)
    shortlist = pl.student_shortlist(pool, region or _first_region(pool), exam_year, track_label, rank_from, rank_to)
    out = _out(spark, out_dir, "student_shortlist")
    named = shortlist.withColumn("_f", export_file_name(
        F.lit(exam_year), F.lit(validate_track(track_label)), F.lit(student_name), ids=()))
    write_workbooks(named.withColumn("_g", F.lit(0)), posixpath.join(out, "workbooks"), "_g", "_f",
                    EXPORT_COLUMNS, [F.col("list_position")], partitions=1).collect()
    replace_table(pl.shortlist_major_summary(shortlist), posixpath.join(out, "major_summary"))
    return shortlist


def shortlist_major_summary(spark: SparkSession, root: str, region: str | None = None,
                            exam_year: int = DEFAULT_YEAR, track_label: str = pl.DEFAULT_TRACK_LABEL,
                            rank_from=pl.DEFAULT_RANK_FROM, rank_to=pl.DEFAULT_RANK_TO) -> DataFrame:
    """Mean rank per major of one student's shortlist, majors numbered by that mean."""
    pool = _pool(spark, root)
    return pl.shortlist_major_summary(
        pl.student_shortlist(pool, region or _first_region(pool), exam_year, track_label, rank_from, rank_to))


# --- cohorts ----------------------------------------------------------------

def cohort_band_join(spark: SparkSession, root: str) -> DataFrame:
    """Every request matched with every pool programme whose last-year rank lies in its band."""
    return c.cohort_band_join(_applicants(spark, root), _pool(spark, root))


def latest_request_shortlist(spark: SparkSession, root: str) -> DataFrame:
    """Band matches of each student's latest request only."""
    return c.latest_request_shortlist(_applicants(spark, root), _pool(spark, root))


def applicant_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per request: programmes and distinct schools inside its band."""
    return bc.applicant_band_counts(_applicants(spark, root), _pool(spark, root))


def band_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per pool programme: how many students' latest bands contain its last-year rank."""
    return c.band_demand(_applicants(spark, root), _pool(spark, root))


def band_position_split(spark: SparkSession, root: str) -> DataFrame:
    """Per request: band matches better than the student's own rank (reach) and the rest (safety)."""
    return bc.band_position_split(_applicants(spark, root), _pool(spark, root))


def admission_simulation(spark: SparkSession, root: str) -> DataFrame:
    """Which programme each student gets if better-ranked students choose first."""
    return simulate_admission(_applicants(spark, root), _pool(spark, root))


def cohort_major_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per request and major among its matches: mean rank, count, and order by mean."""
    return c.cohort_major_summary(_applicants(spark, root), _pool(spark, root))


def applicant_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every request checked; invalid ones are also written to a quarantine table."""
    checked = c.validate_requests(_applicants(spark, root))
    out = _out(spark, out_dir, "applicant_validation")
    replace_table(checked.where(~F.col("valid")), posixpath.join(out, "quarantine"))
    return checked.select("request_id", "valid", "reason")


def export_name(spark: SparkSession, root: str) -> DataFrame:
    """A safe output file name for every request (year, track, name, student and request id)."""
    a = _applicants(spark, root)
    return a.select("request_id", export_file_name(
        "exam_year", request_track("track"), "student_name").alias("file_name"))


def _shortlist_rows(applicants: DataFrame, pool: DataFrame) -> BandRows:
    """Every request's band matches with all export columns, and names for its files."""
    name = export_file_name("exam_year", request_track("track"), "student_name")
    requests = c.keyed_requests(applicants).select(
        *c.MATCH_KEYS, "best_rank", "worst_rank", "request_id", name.alias("_file"),
        F.regexp_replace(name, r"\.xlsx$", ".html").alias("_html_file"))
    programmes = c.ranked_pool(pool).select("track_key", *EXPORT_COLUMNS)
    return BandRows(programmes, requests, c.MATCH_KEYS, "prior_rank", "best_rank", "worst_rank")


def workbook_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One workbook per request with matches; the files written and their row counts."""
    rows = _shortlist_rows(_applicants(spark, root), _pool(spark, root))
    out = _out(spark, out_dir, "workbook_export")
    files = write_workbooks(rows, posixpath.join(out, "workbooks"), "request_id", "_file",
                            EXPORT_COLUMNS, c.shortlist_order())
    path = replace_table(files, posixpath.join(out, "files"))
    return spark.read.parquet(path).select(
        F.col("group_key").cast("bigint").alias("request_id"), "file_name", "data_rows")


def html_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One HTML document per request with matches, written as files in the same pass."""
    rows = _shortlist_rows(_applicants(spark, root), _pool(spark, root))
    out = _out(spark, out_dir, "html_report")
    docs = html_documents(rows, ["request_id", "_html_file"], EXPORT_COLUMNS, c.shortlist_order(),
                          out_dir=posixpath.join(out, "reports"), file_col="_html_file")
    # Reports lying side by side share most of their rows; zstd finds such distant repeats, snappy does not.
    path = replace_table(docs.select("request_id", "html"), posixpath.join(out, "reports_table"), compression="zstd")
    return spark.read.parquet(path)


def cohort_shortlist_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every request's numbered shortlist, written as one workbook and one report each.

    A single pass streams each request's rows into its workbook and report and
    numbers them; the numbering is published as a table.
    """
    out = _out(spark, out_dir, "cohort_export")
    rows = _shortlist_rows(_applicants(spark, root), _pool(spark, root))
    positions = write_shortlist_files(rows, out, "request_id", "_file", "pool_row_id",
                                      EXPORT_COLUMNS, c.shortlist_order())
    path = replace_table(positions, posixpath.join(out, "shortlists"))
    return spark.read.parquet(path).select("request_id", "pool_row_id", "list_position")


def enriched_plan_shortlist(spark: SparkSession, root: str) -> DataFrame:
    """Every request matched with enriched plan rows whose last-year rank is in its band."""
    # The band join reads its points several times; the plan is enriched once.
    enriched = stored_once(_enriched(spark, root, _prepared(spark, root))
                           .where(F.col("prior_rank").isNotNull())
                           .select("region", "exam_year", F.col("track").alias("track_key"), "plan_row_id",
                                   F.col("track").alias("plan_track"), "prior_rank"), "enriched-ranks")
    req = c.keyed_requests(_applicants(spark, root)).select(
        "region", "exam_year", "track_key", "request_id", "best_rank", "worst_rank")
    matched = band_join(enriched, req, c.MATCH_KEYS, "prior_rank", "best_rank", "worst_rank",
                        c.BAND_BUCKETS)
    return matched.select("request_id", "plan_row_id", F.col("plan_track").alias("track"), "prior_rank")

