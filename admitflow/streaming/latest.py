"""A table of each student's latest request, kept up to date by merges.

The table is stored as numbered versions (``version=N``). A merge reads the
newest complete version, combines it with the new submissions, keeps per
student the request with the greatest (submitted_at, request_id), and writes
the next version. A crash mid-merge leaves an incomplete folder that readers
skip, and merging the same input twice changes nothing, because an older or
equal request never replaces the stored one.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from admitflow.operators.cohort import latest_requests
from admitflow.schemas import SCHEMAS
from admitflow.session import hadoop_path

COLUMNS = tuple(SCHEMAS["applicants"].fieldNames())


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the complete versions (those with a _SUCCESS marker), ascending."""
    fs, base = hadoop_path(spark, table_dir)
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_latest_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    versions = _versions(spark, table_dir)
    if not versions:
        return None
    path = posixpath.join(table_dir, f"version={versions[-1]}")
    return spark.read.schema(SCHEMAS["applicants"]).parquet(path).select(*COLUMNS)


def merge_latest_requests(spark: SparkSession, table_dir: str, submissions: DataFrame) -> DataFrame:
    """Merge ``submissions`` into the table and return the new version.

    New students are inserted; a stored request is replaced only by a later one.
    """
    versions = _versions(spark, table_dir)
    current = read_latest_table(spark, table_dir)
    combined = submissions.select(*COLUMNS)
    if current is not None:
        combined = current.unionByName(combined)
    nxt = (versions[-1] + 1) if versions else 0
    path = posixpath.join(table_dir, f"version={nxt}")
    latest_requests(combined).select(*COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.schema(SCHEMAS["applicants"]).parquet(path).select(*COLUMNS)
