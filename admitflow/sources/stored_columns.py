"""Which columns the files of a dataset really hold, read from each file's own schema.

A declared schema, or the merged one of a folder, hides what single files lack.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.schemas import REQUIRED_LISTING_COLUMNS
from admitflow.session import ship_package
from admitflow.sinks.files import filesystem, storage_path


def _column_names(path: str) -> list[str]:
    files, inner = filesystem(storage_path(path))
    return pq.read_schema(inner, filesystem=files).names


def stored_columns(spark: SparkSession, folder: str) -> DataFrame:
    """path and columns of every Parquet file under ``folder``; tasks read only the files' footers."""
    ship_package(spark)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(columns=frame["path"].map(_column_names))

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(folder).select("path"))
    return files.mapInPandas(read, "path string, columns array<string>")


def lacking_columns(files: DataFrame, columns: Sequence[str] = REQUIRED_LISTING_COLUMNS) -> DataFrame:
    """Each file's required columns that it lacks: path, column_name, in_no_file.

    ``files`` have path and columns, as ``stored_columns`` gives them.
    ``in_no_file`` tells whether every file lacks the column. Names are compared
    exactly; files that hold all columns give no row.
    """
    lacking = files.select("path", F.explode(F.array_except(F.lit(list(columns)), "columns")).alias("column_name"))
    held = files.select(F.explode("columns").alias("column_name")).distinct().withColumn("_held", F.lit(True))
    return lacking.join(held, "column_name", "left").select("path", "column_name", F.col("_held").isNull().alias("in_no_file"))
