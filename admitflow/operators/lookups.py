"""Lookups of values that a list need not hold, such as the rank of an unlisted score.

Every distinct value is looked up once: values and list lines are sorted
together, and each value takes the last line passed on the way down. However
many rows ask for the same value, and however far apart listed values lie, the
work depends only on how many distinct ones there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def line_at_or_above(points: DataFrame, lines: DataFrame, keys: Sequence[str], value: str, found: str,
                     listed: str) -> DataFrame:
    """``points`` with ``found``, from the line with the smallest ``value`` at or above the point's.

    ``lines`` have ``keys``, ``value`` and ``found``, with no value twice under
    equal keys. ``listed`` tells whether there is any line under the point's
    keys. Both columns are null if a key or the point's value is. Every point
    is kept once.
    """
    keys = list(keys)
    asked = points.select(*keys, value).where(F.col(value).isNotNull()).distinct().withColumn(
        "_line", F.lit(None).cast(f"struct<{found}:{lines.schema[found].dataType.simpleString()}>"))
    known = lines.select(*keys, value, F.struct(found).alias("_line"))
    group = Window.partitionBy(*keys)
    downwards = group.orderBy(F.col(value).desc(), F.col("_line").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    answers = (known.unionByName(asked).withColumn("_above", F.last("_line", ignorenulls=True).over(downwards))
               .withColumn(listed, F.count("_line").over(group) > 0)
               .where(F.col("_line").isNull()).select(*keys, value, F.col(f"_above.{found}").alias(found), listed))
    return points.join(answers, [*keys, value], "left")
