"""A bounded, broadcast bit table that tells most keys apart from a set.

Finding the few rows of a large table whose key is in a set needs no shuffle of
the other rows: a bit is set for each key's low bits, and rows whose bit is
clear are certainly outside. The table has a fixed size (16 MB), whatever the
set holds; a very large set only lets more rows through, so callers always
follow with an exact step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


def key_filter(keys: DataFrame, column: str):
    """A function from a long column to a boolean one: may the key be in ``keys``?

    Null keys are never in the set.
    """
    spark = keys.sparkSession
    bit = F.col(column).bitwiseAND(F.lit((1 << BITS) - 1))
    words = (keys.where(F.col(column).isNotNull()).select(bit.alias("bit"))
             .selectExpr("shiftright(bit, 6) AS word", "shiftleft(1L, CAST(bit % 64 AS INT)) AS mask")
             .groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas())
    table = np.zeros(1 << (BITS - 6), dtype=np.int64)
    table[words["word"].to_numpy(np.int64)] = words["mask"].to_numpy(np.int64)
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def may_hold(key: pd.Series) -> pd.Series:
        known = key.notna().to_numpy()
        low = key.fillna(0).to_numpy(np.int64) & ((1 << BITS) - 1)
        return pd.Series(known & ((shared.value[low >> 6] >> (low & 63)) & 1).astype(bool))

    return may_hold
