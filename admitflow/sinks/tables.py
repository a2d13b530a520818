"""Publishing result tables to shared storage and SQL databases."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from admitflow.session import shared_dir


def replace_table(df: DataFrame, path: str, partition_by=(), fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` under ``path``, replacing whatever the path held before; ``options`` are the format's own."""
    writer = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back, so that several outputs compute it once."""
    return df.sparkSession.read.parquet(replace_table(df, shared_dir(df.sparkSession, name)))


def replace_sql_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Drop and recreate ``table`` over JDBC, then insert every row of ``df``.

    Spark's overwrite mode without ``truncate`` drops the table and creates it
    from the DataFrame's schema; rows are inserted in parallel by the tasks.
    """
    (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
     .option("truncate", "false").options(**(properties or {})).save())


def read_sql_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**(properties or {})).load())


def embedded_database_url(spark: SparkSession, name: str) -> str:
    """JDBC URL of a new embedded Derby database in a fresh local folder.

    Embedded Derby lives inside the driver's JVM, so it serves local runs and
    tests; cluster jobs pass the URL of a shared database instead.
    """
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("pass the JDBC URL of a database that all executors reach")
    folder = tempfile.mkdtemp(prefix="admitflow-db-")
    return f"jdbc:derby:{os.path.join(folder, name)};create=true"
