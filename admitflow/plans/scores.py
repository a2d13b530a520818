"""Score jobs: rank sheets, rank lookups, saved score pages and distributions."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.operators import forecast as fc
from admitflow.operators import score_pages as sp
from admitflow.operators import sheets as sh
from admitflow.schemas import read_table
from admitflow.session import shared_dir
from admitflow.sinks.files import publish_workbooks
from admitflow.sinks.tables import embedded_database_url, replace_sql_table, replace_table, stored_once


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or shared_dir(spark, name)


def _sheets(spark, root):
    return read_table(spark, root, "rank_sheets")


def _pages(spark, root):
    return read_table(spark, root, "score_pages")


# --- rank sheets ------------------------------------------------------------

def rank_from_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every listed score's rank computed from head counts, ignoring the listed cumulative."""
    return sh.rank_from_counts(_sheets(spark, root))


def rank_sheet_check(spark: SparkSession, root: str) -> DataFrame:
    """Sheet lines whose listed cumulative count differs from the computed rank."""
    return sh.rank_sheet_check(_sheets(spark, root))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Head counts per five-point score bin from the rank sheets, bins numbered from the top."""
    return sh.score_histogram(_sheets(spark, root)).select(
        "region", "exam_year", "track", "score_bin", "students", "bin_order")


def cutoff_rank_asof(spark: SparkSession, root: str) -> DataFrame:
    """Every cutoff score's rank, also for scores the sheet does not list."""
    return sh.cutoff_rank_asof(read_table(spark, root, "cutoff_rows"), _sheets(spark, root))


def equal_rank_score(spark: SparkSession, root: str) -> DataFrame:
    """Every listed score mapped to last year's score reached at the same rank."""
    return sh.equal_rank_score(_sheets(spark, root))


def applicant_equal_score(spark: SparkSession, root: str) -> DataFrame:
    """Each applicant's own rank turned into last year's score at that rank."""
    return sh.applicant_equal_score(read_table(spark, root, "applicants"), _sheets(spark, root))


def applicant_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Each applicant's own rank as a percentage of the candidates of their sheet."""
    return sh.applicant_percentile(read_table(spark, root, "applicants"), _sheets(spark, root))


def cutoff_rank_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each programme's expected cutoff rank for every exam year, from its earlier years alone."""
    found = fc.forecast_cutoff_ranks(read_table(spark, root, "cutoff_rows"), _sheets(spark, root))
    return found.select(*fc.PROGRAMME, "exam_year", "forecast_rank", "actual_rank")


def cutoff_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far forecasts of past years were off, against carrying the latest rank forward."""
    return fc.forecast_backtest(fc.forecast_cutoff_ranks(read_table(spark, root, "cutoff_rows"), _sheets(spark, root)))


def cutoff_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each programme's lowest cutoff score and its rank against the year before."""
    return sh.cutoff_trend(read_table(spark, root, "cutoff_rows"), _sheets(spark, root))


# --- saved pages ------------------------------------------------------------

def page_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every saved page body decoded as UTF-8, flagging bodies that needed replacements."""
    return sp.decode_pages(_pages(spark, root)).select("page_id", "text", "bad_bytes")


def score_page_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per page URL: the latest fetch and the number of fetches."""
    return sp.latest_fetches(_pages(spark, root).select("url", "page_id", "fetched_at"))


def html_table_positional(spark: SparkSession, root: str) -> DataFrame:
    """Five positional text cells per row of each page's first table, or an error row."""
    return sp.positional_rows(_pages(spark, root)).select(
        "page_id", "row_no", *sp.POSITIONAL_COLUMNS, "error")


def html_table_headed(spark: SparkSession, root: str) -> DataFrame:
    """Header names and cell texts per row of each page's first table, or an error row."""
    return sp.headed_rows(_pages(spark, root)).select("page_id", "row_no", "headers", "cells", "error")


def page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every page fetch whose score table cannot be cleaned, with the first reason."""
    return sp.page_quarantine(_pages(spark, root))


def publish_score_table(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    """Replace the cleaned score table and the quarantine of failing pages."""
    checked = stored_once(sp.checked_rows(sp.latest_pages(pages)), "parsed-pages")
    path = replace_table(sp.clean_rows(checked), posixpath.join(out_dir, "score_table"))
    replace_table(sp.failed_pages(checked), posixpath.join(out_dir, "page_quarantine"))
    return spark.read.parquet(path)


def score_table_extract(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean score rows of each url's latest fetch, as published."""
    out = _out(spark, out_dir, "score_table")
    return publish_score_table(spark, _pages(spark, root), out).select(
        "page_id", "region", "exam_year", "row_no", "score", *sp.COUNT_COLUMNS)


def score_distribution_report(spark: SparkSession, root: str, out_dir: str | None = None,
                              jdbc_url: str | None = None) -> DataFrame:
    """Students per five-point bin and track from the cleaned summary pages.

    Side outputs: the cleaned score table (unfiltered, unbinned) as a table, a
    SQL table and workbooks per region and year; the quarantine of failing
    pages; and the histogram table.
    """
    out = _out(spark, out_dir, "score_distribution")
    clean = publish_score_table(spark, _pages(spark, root), out)
    url = jdbc_url or embedded_database_url(spark, "scores")
    replace_sql_table(clean, url, "score_distribution")
    publish_workbooks(clean, out, "score_table", by=("region", "exam_year"),
                      order=[F.col("page_id"), F.col("row_no")])
    path = replace_table(sp.score_distribution(clean), posixpath.join(out, "histogram"))
    return spark.read.parquet(path)


def score_table_scrape(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Header and cell rows of each url's latest fetch, stored; failing pages are listed."""
    out = _out(spark, out_dir, "score_scrape")
    rows, failures = sp.score_table_scrape(_pages(spark, root))
    replace_table(failures, posixpath.join(out, "skipped_pages"))
    path = replace_table(rows, posixpath.join(out, "scraped_scores"))
    stored = spark.read.parquet(path)
    publish_workbooks(stored.withColumns({"headers": F.to_json("headers"), "cells": F.to_json("cells")}), out,
                      "scraped_scores", by=("region", "exam_year"), order=[F.col("page_id"), F.col("row_no")])
    return stored.select("page_id", "row_no", "headers", "cells")


def page_rank_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Scores where a summary page's head count differs from its rank sheet."""
    return sp.page_rank_reconcile(_pages(spark, root), _sheets(spark, root))
