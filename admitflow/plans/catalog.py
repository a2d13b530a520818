"""Catalog jobs: school directory, plan preparation and enrichment, publishing.

Every job takes a Spark session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns a DataFrame. Jobs with published side
outputs write them under ``out_dir`` (by default a fresh folder under the
session's shared checkpoint folder) and return the rows read back from what
they published, so the result is what a consumer of the tables would see.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.functions.labels import fee_label as fee_label_expr
from admitflow.functions.text import strip_brackets as strip_brackets_expr
from admitflow.functions.tracks import sheet_track
from admitflow.operators import directory as d
from admitflow.operators import graph
from admitflow.operators import plan_lines as p
from admitflow.operators.score_pages import score_table_scrape as scrape_pages
from admitflow.schemas import read_table, require_stored_columns
from admitflow.session import shared_dir
from admitflow.sinks.files import publish_workbooks
from admitflow.sinks.tables import (embedded_database_url, read_sql_table, replace_sql_table,
                                    replace_table)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or shared_dir(spark, name)


# --- school directory -------------------------------------------------------

def union_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every listing row with its file order (history file 0, physics 1) and global listing position."""
    listings = read_table(spark, root, "school_listings")
    return d.union_listings(listings).select("source_file", "row_no", "source_order", "listing_order")


def first_per_school(spark: SparkSession, root: str) -> DataFrame:
    """The first listing row of each school name in listing order; later rows are dropped."""
    return d.first_per_school(read_table(spark, root, "school_listings"))


def school_labels(spark: SparkSession, root: str) -> DataFrame:
    """City label (capital marked) and tier tags of every listing row."""
    return d.school_labels(read_table(spark, root, "school_listings"))


def school_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Schools whose listing rows disagree on an attribute, one row per conflicting column."""
    return d.school_attribute_conflicts(read_table(spark, root, "school_listings"))


def school_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """School codes and bare names linked directly or through others, as one identity per component."""
    return graph.school_identity_components(read_table(spark, root, "plan_rows"),
                                            read_table(spark, root, "school_listings"))


def tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of directory schools per province and tier."""
    return d.tier_summary(d.school_directory(read_table(spark, root, "school_listings")))


def publish_directory(spark: SparkSession, listings: DataFrame, out_dir: str) -> DataFrame:
    """Replace the directory table and export it as a workbook."""
    path = replace_table(d.school_directory(listings), posixpath.join(out_dir, "school_info"))
    published = spark.read.parquet(path)
    publish_workbooks(published, out_dir, "school_info", by=("province",), order=[F.col("school_name")])
    return published


def school_directory_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The directory as published: one row per school name."""
    require_stored_columns(spark, root, "school_listings")
    out = _out(spark, out_dir, "school_directory")
    return publish_directory(spark, read_table(spark, root, "school_listings"), out)


def sql_table_replace(spark: SparkSession, root: str, url: str | None = None,
                      table: str = "school_info", properties: dict | None = None) -> DataFrame:
    """Replace a SQL table with the directory and return the rows read back.

    Without a ``url`` an embedded Derby database is created in a fresh local
    folder, private to this process; that default suits local runs only, and
    a cluster passes the URL of a real database.
    """
    if url is None:
        url = embedded_database_url(spark, "admissions")
    directory = d.school_directory(read_table(spark, root, "school_listings"))
    replace_sql_table(directory, url, table, properties)
    return read_sql_table(spark, url, table, properties).select(
        "school_name", "province", "city", "tier")


# --- plan lines -------------------------------------------------------------

def eligible_plans(spark: SparkSession, root: str) -> DataFrame:
    """Ids of plan lines for open places in the undergraduate batch."""
    return p.eligible_plans(read_table(spark, root, "plan_rows")).select("plan_row_id")


def split_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each plan line once per track its label names."""
    return p.split_tracks(read_table(spark, root, "plan_rows")).select("plan_row_id", "track")


def strip_brackets(spark: SparkSession, root: str) -> DataFrame:
    """Every plan school name with its bracketed notes removed."""
    return read_table(spark, root, "plan_rows").select(
        "plan_row_id", strip_brackets_expr("school_name").alias("bare_name"))


def fee_label(spark: SparkSession, root: str) -> DataFrame:
    """The tuition and length-of-study label of every plan line."""
    return read_table(spark, root, "plan_rows").select("plan_row_id", fee_label_expr().alias("fee_label"))


def join_school(spark: SparkSession, root: str) -> DataFrame:
    """Province, city label and tier of every plan line's school, matched by bracket-free name."""
    directory = d.school_directory(read_table(spark, root, "school_listings"))
    return p.join_school(read_table(spark, root, "plan_rows"), directory).select(
        "plan_row_id", "province", "city", "tier")


def join_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Last year's cutoff score for every plan line and track, by exact school and major names."""
    rows = p.split_tracks(read_table(spark, root, "plan_rows"))
    return p.join_cutoff(rows, read_table(spark, root, "cutoff_rows")).select(
        "plan_row_id", "track", "cutoff_score")


def join_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every cutoff score with the rank the sheet lists for exactly that score."""
    return p.join_rank(read_table(spark, root, "cutoff_rows"), read_table(spark, root, "rank_sheets"))


def unmatched_schools(spark: SparkSession, root: str) -> DataFrame:
    """Bracket-free plan school names with no directory entry, and how many plan lines they affect."""
    directory = d.school_directory(read_table(spark, root, "school_listings"))
    return p.unmatched_schools(read_table(spark, root, "plan_rows"), directory)


def duplicate_cutoff_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cutoff keys held by two or more rows, with the spread of their scores."""
    key = ["region", "exam_year", "track", "school_name", "major_name"]
    c = (read_table(spark, root, "cutoff_rows").withColumn("track", sheet_track("track"))
         .where(F.col("track").isNotNull()))
    return (c.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("cutoff_score").alias("distinct_scores"),
                 F.min("cutoff_score").alias("min_score"), F.max("cutoff_score").alias("max_score"))
            .where(F.col("row_count") >= 2))


def new_programmes(spark: SparkSession, root: str) -> DataFrame:
    """Eligible programmes per track that had no cutoff row the year before."""
    return p.new_programmes(read_table(spark, root, "plan_rows"), read_table(spark, root, "cutoff_rows"))


def seats_by_school(spark: SparkSession, root: str) -> DataFrame:
    """Plan lines and seats per region, year, track and school code among eligible lines."""
    return p.seats_by_school(read_table(spark, root, "plan_rows"))


def seat_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each programme's planned seats against the year before."""
    return p.seat_changes(read_table(spark, root, "plan_rows"))


# --- preparation, enrichment and the whole refresh ---------------------------

def _prepared(spark: SparkSession, root: str, directory: DataFrame | None = None) -> DataFrame:
    if directory is None:
        directory = d.school_directory(read_table(spark, root, "school_listings"))
    return p.prepare_plans(read_table(spark, root, "plan_rows"), directory)


def _enriched(spark: SparkSession, root: str, prepared: DataFrame) -> DataFrame:
    return p.enrich_plans(prepared, read_table(spark, root, "cutoff_rows"),
                          read_table(spark, root, "rank_sheets"))


def publish_by_track(spark: SparkSession, rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Replace table ``name`` (partitioned by track) and export it as workbooks.

    One workbook per track and region: a region's plan fits a sheet, while a
    whole track across many regions may not.
    """
    path = replace_table(rows, posixpath.join(out_dir, name), partition_by=("track",))
    published = spark.read.parquet(path).select(*rows.columns)
    publish_workbooks(published, out_dir, name, by=("track", "region"), order=[F.col("plan_row_id")])
    return published


def plan_preparation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Prepared plan rows, published per track."""
    out = _out(spark, out_dir, "plan_preparation")
    return publish_by_track(spark, _prepared(spark, root), out, "prepared_plans")


def plan_enrichment(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Enriched plan rows, published per track."""
    out = _out(spark, out_dir, "plan_enrichment")
    return publish_by_track(spark, _enriched(spark, root, _prepared(spark, root)), out, "enriched_plans")


def dataset_publish(spark: SparkSession, root: str, out_dir: str | None = None,
                    name: str = "enriched_plans") -> DataFrame:
    """Publish the enriched plans under ``name``, split by track; return them read back."""
    out = _out(spark, out_dir, "published")
    rows = _enriched(spark, root, _prepared(spark, root))
    path = replace_table(rows, posixpath.join(out, name), partition_by=("track",))
    return spark.read.parquet(path).select(*p.ENRICHED_COLUMNS)


def plan_refresh_all(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole catalog refresh in one run, publishing every stage.

    Scraped score tables, the school directory, prepared and enriched plans
    are each replaced. The plan step reads the directory published in this
    same run. A failing page is listed and skipped; the rest goes on.
    """
    require_stored_columns(spark, root, "school_listings")
    out = _out(spark, out_dir, "catalog")
    listings = read_table(spark, root, "school_listings")
    scraped, failures = scrape_pages(read_table(spark, root, "score_pages"))
    scraped_path = replace_table(scraped, posixpath.join(out, "scraped_scores"))
    replace_table(failures, posixpath.join(out, "scrape_failures"))
    publish_workbooks(spark.read.parquet(scraped_path), out, "scraped_scores", by=("region", "exam_year"),
                      order=[F.col("page_id"), F.col("row_no")])
    directory = publish_directory(spark, listings, out)
    prepared = publish_by_track(spark, _prepared(spark, root, directory), out, "prepared_plans")
    return publish_by_track(spark, _enriched(spark, root, prepared), out, "enriched_plans")


def tier_rank_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rank range of enriched plan rows per region, year, track and school tier."""
    return p.tier_rank_summary(_enriched(spark, root, _prepared(spark, root)))


def tier_cutoff_bands(spark: SparkSession, root: str) -> DataFrame:
    """Where most of a school tier's last-year cutoff ranks lie: the 10th and 90th percentile."""
    return p.tier_cutoff_bands(_enriched(spark, root, _prepared(spark, root)))


def plan_line_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Plan lines that repeat the line before them in their file."""
    return p.plan_line_duplicates(read_table(spark, root, "plan_rows"))


def elective_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of the prepared plan each pair of second subjects opens."""
    return p.elective_coverage(read_table(spark, root, "plan_rows"))


def school_seat_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each school's share of the open undergraduate places per region, year and track."""
    return p.school_seat_shares(read_table(spark, root, "plan_rows"))
