"""Named datasets in shared storage, loaded by path with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from admitflow.schemas import SCHEMAS


def load_dataset(spark: SparkSession, path: str, schema: T.StructType | str,
                 fmt: str = "parquet") -> DataFrame:
    """Every stored row of the dataset at ``path``, with the declared columns only.

    ``schema`` is a StructType or the name of a declared table. One file or
    many, partitioned folders or not: partition values come from folder
    names and take the declared types, a declared column missing from the
    files comes back null, and undeclared columns are not returned.
    """
    if isinstance(schema, str):
        schema = SCHEMAS[schema]
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())
