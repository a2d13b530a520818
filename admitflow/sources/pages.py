"""Saved web pages read from a folder of files, one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_pages(spark: SparkSession, folder: str, pattern: str = "*.html") -> DataFrame:
    """(url, fetched_at, body) for every saved page file under ``folder``.

    ``url`` is the file's path and ``fetched_at`` its modification time. The
    result has the shape of the score_pages table's body columns, so the page
    operators apply to it unchanged (give it a ``page_id`` first).
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder)
            .select(F.col("path").alias("url"), F.col("modificationTime").alias("fetched_at"),
                    F.col("content").alias("body")))
