"""School directory from last year's plan files (school listings).

The directory has one row per school name with province, a city label that
marks provincial capitals, and comma-joined tier tags. When a name occurs in
several files the first row wins, in listing order: the history file before
the physics file, then file name, then row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.functions.labels import city_label, tier_tags
from admitflow.functions.text import trim_ws
from admitflow.schemas import require_columns

# File order of the listing files: the history file first, then physics.
TRACK_FILE_ORDER = (("历史", 0), ("物理", 1))
ATTRIBUTE_COLUMNS = ("province", "city", "is_capital", "is_985", "is_211", "is_dfc")


def source_order() -> F.Column:
    t = trim_ws("track_file")
    expr = None
    for name, order in TRACK_FILE_ORDER:
        expr = (F.when(t == name, F.lit(order)) if expr is None
                else expr.when(t == name, F.lit(order)))
    return expr


def union_listings(*listings: DataFrame) -> DataFrame:
    """Append listing tables by column name and number every row in listing order.

    ``source_order`` is 0 for the history file, 1 for physics, null otherwise.
    ``listing_order`` is a global row number, computed without a one-partition
    window: rows are counted per file, file offsets come from a running sum
    over the (few) files, and each row adds its position within its file. A
    workbook holds at most 1,048,576 rows, which bounds the per-file window.
    """
    combined = listings[0]
    for other in listings[1:]:
        combined = combined.unionByName(other, allowMissingColumns=True)
    combined = combined.withColumn("source_order", source_order())
    file_key = ("source_order", "source_file")
    files = combined.groupBy(*file_key).agg(F.count(F.lit(1)).alias("_n"))
    by_file = Window.orderBy(F.col("source_order").asc_nulls_last(), F.col("source_file").asc_nulls_last())
    files = files.withColumn("_offset", F.sum("_n").over(by_file) - F.col("_n")).drop("_n")
    within = Window.partitionBy(*file_key).orderBy("row_no")
    return (combined.join(files, [combined[k].eqNullSafe(files[k]) for k in file_key], "inner")
            .select(combined["*"], files["_offset"])
            .withColumn("listing_order", (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .drop("_offset"))


def first_per_school(listings: DataFrame) -> DataFrame:
    """The first whole row of every non-null school name, in listing order.

    A min_by aggregate keyed by name: partial aggregation before the shuffle
    keeps one candidate row per name and partition, so a school that fills a
    third of the table costs no more than any other.
    """
    cols = listings.columns
    order = F.struct(F.coalesce(source_order(), F.lit(len(TRACK_FILE_ORDER))).alias("o"),
                     F.col("source_file"), F.col("row_no"))
    return (listings.where(F.col("school_name").isNotNull())
            .groupBy("school_name")
            .agg(F.min_by(F.struct(*cols), order).alias("_first"))
            .select(*[F.col(f"_first.{c}").alias(c) for c in cols]))


def school_labels(listings: DataFrame) -> DataFrame:
    """City label and tier tags of every listing row."""
    return listings.select("source_file", "row_no", city_label().alias("city_label"),
                           tier_tags().alias("tier"))


def school_directory(listings: DataFrame) -> DataFrame:
    """One row per school name: province, city label, tier ('' when no tier)."""
    require_columns(listings)
    first = first_per_school(listings)
    return first.select("school_name", "province", city_label().alias("city"),
                        tier_tags().alias("tier"))


def school_attribute_conflicts(listings: DataFrame) -> DataFrame:
    """Schools whose rows disagree on an attribute (null counts as a value).

    The attributes are unpivoted to (school, column, value) and de-duplicated
    with partial aggregation, so only distinct values travel.
    """
    named = listings.where(F.col("school_name").isNotNull())
    long = named.select("school_name", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ATTRIBUTE_COLUMNS
    ])).alias("_kv")).select("school_name", "_kv.column_name", "_kv.value")
    distinct_values = (long.distinct()
                       .groupBy("school_name", "column_name")
                       .agg(F.count(F.lit(1)).alias("distinct_values")))
    rows = named.groupBy("school_name").agg(F.count(F.lit(1)).alias("row_count"))
    return (distinct_values.where(F.col("distinct_values") > 1).join(rows, "school_name")
            .select("school_name", "column_name", "distinct_values", "row_count"))


def tier_summary(directory: DataFrame) -> DataFrame:
    """Directory schools per province and tier, null province and '' tier included."""
    return directory.groupBy("province", "tier").agg(F.count(F.lit(1)).alias("schools"))
