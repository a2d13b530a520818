"""Shared rules: white space, table reading and tables stored between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.session import shared_dir

# The characters that separate words: space, and tab to carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> F.Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(c: F.Column) -> F.Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(c, UPPER, UPPER.lower())


def id_remainder(modulus: int, column: str = "doc_id") -> F.Column:
    """crc32 of the id written as text, modulo ``modulus``; null ids count as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps read the files, so losing an executor never recomputes (or
    changes) what was already decided, and each step reads only its columns.
    """
    return stored_at(df, shared_dir(df.sparkSession, name), batch_rows)


def stored_at(df: DataFrame, path: str, batch_rows: int | None = None) -> DataFrame:
    """``stored`` at a given path. Python workers get ``batch_rows`` rows at a time, if given, to save memory."""
    conf, setting = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = conf.get(setting)
    conf.set(setting, str(batch_rows or usual))
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(setting, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)
