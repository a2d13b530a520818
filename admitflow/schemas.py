"""Declared schemas of the input tables, and the table reader.

Every table is read with its declared schema, never an inferred one, so codes
stay text (leading zeros kept) and a column missing from the files comes back
as null instead of failing the job.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
          "TIMESTAMP": T.TimestampType(), "BINARY": T.BinaryType()}


def _schema(spec: str) -> T.StructType:
    """A StructType from 'name TYPE, ...' (no session needed); every column nullable."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "plan_rows": _schema(
        "plan_row_id BIGINT, source_file STRING, row_no BIGINT, region STRING, exam_year INT, "
        "school_code STRING, school_name STRING, major_code STRING, major_name STRING, "
        "plan_kind STRING, batch STRING, track_label STRING, tuition STRING, years STRING, "
        "note STRING, elective STRING, seats BIGINT"),
    "pool_rows": _schema(
        "pool_row_id BIGINT, region STRING, exam_year INT, track STRING, school_code STRING, "
        "school_name STRING, major_code STRING, major_name STRING, prior_rank_raw STRING, "
        "seats BIGINT, tuition STRING"),
    "cutoff_rows": _schema(
        "region STRING, exam_year INT, track STRING, school_name STRING, major_name STRING, "
        "cutoff_score BIGINT"),
    "rank_sheets": _schema(
        "region STRING, exam_year INT, track STRING, score BIGINT, head_count BIGINT, "
        "cumulative BIGINT"),
    "score_pages": _schema(
        "page_id BIGINT, url STRING, region STRING, exam_year INT, fetched_at TIMESTAMP, "
        "body BINARY"),
    "school_listings": _schema(
        "source_file STRING, row_no BIGINT, region STRING, exam_year INT, track_file STRING, "
        "school_code STRING, school_name STRING, province STRING, city STRING, "
        "is_capital STRING, is_985 STRING, is_211 STRING, is_dfc STRING, major_name STRING, "
        "seats BIGINT"),
    "applicants": _schema(
        "request_id BIGINT, student_id BIGINT, student_name STRING, region STRING, "
        "exam_year INT, track STRING, student_rank BIGINT, best_rank BIGINT, "
        "worst_rank BIGINT, submitted_at TIMESTAMP"),
}

# The listing columns the school directory cannot be built without.
REQUIRED_LISTING_COLUMNS = (
    "school_code", "school_name", "province", "city",
    "is_capital", "is_985", "is_211", "is_dfc",
)


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under a data folder: ``<root>/<name>.parquet``."""
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def require_stored_columns(spark: SparkSession, root: str, name: str, columns=REQUIRED_LISTING_COLUMNS) -> None:
    """``require_columns`` for what the files of a table really hold.

    ``read_table`` fills missing columns with nulls, so it cannot tell.
    """
    require_columns(spark.read.option("mergeSchema", "true").parquet(table_path(root, name)), columns)


def require_columns(df: DataFrame, columns=REQUIRED_LISTING_COLUMNS) -> DataFrame:
    """Raise naming every required column that ``df`` lacks; starts no job."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df
