"""How many intervals cover each point, without producing (interval, point) pairs.

For a point p, the covering intervals number #{lo <= p} - #{hi < p}. Sweeping
the value axis in order, an interval opens (+1) at lo and closes (-1) just
after hi, and the running sum at p is the answer: at equal values, openings
come before points and closings after them, so both ends are inclusive.

A plain sweep would be one window over each key, and one key may hold a third
of the data. The axis is therefore cut into buckets of ``width``: the running
sum at p is the total of all earlier buckets (a window over one row per bucket
of a key, bounded by range / width) plus the running sum inside p's bucket (a
window over the distinct values in one bucket). Events are pre-aggregated per
distinct value and points de-duplicated before either window, so the work is
linear in the inputs instead of in the number of covering pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_OPEN, _POINT, _CLOSE = 0, 1, 2


def covering_counts(points: DataFrame, intervals: DataFrame, keys: Sequence[str], point: str,
                    lo: str, hi: str, width: int, out: str = "covering") -> DataFrame:
    """``points`` with ``out``: the number of ``intervals`` of equal keys with lo <= point <= hi.

    Null keys, null points, null bounds and intervals with lo > hi count
    nothing; such points get 0.
    """
    keys = list(keys)
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    ivs = intervals.where(F.col(lo).isNotNull() & F.col(hi).isNotNull()
                          & (F.col(lo) <= F.col(hi)) & key_ok)
    opens = ivs.select(*keys, F.col(lo).cast("double").alias("_x"), F.lit(_OPEN).alias("_o"),
                       F.lit(1).cast("bigint").alias("_w"))
    closes = ivs.select(*keys, F.col(hi).cast("double").alias("_x"), F.lit(_CLOSE).alias("_o"),
                        F.lit(-1).cast("bigint").alias("_w"))
    events = opens.unionByName(closes).groupBy(*keys, "_x", "_o").agg(F.sum("_w").alias("_w"))
    probes = (points.where(F.col(point).isNotNull() & key_ok)
              .select(*keys, F.col(point).cast("double").alias("_x")).distinct()
              .withColumn("_o", F.lit(_POINT)).withColumn("_w", F.lit(0).cast("bigint")))
    sweep = events.unionByName(probes).withColumn("_b", F.floor(F.col("_x") / F.lit(width)))

    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (sweep.groupBy(*keys, "_b").agg(F.sum("_w").alias("_bt"))
              .withColumn("_before", F.coalesce(F.sum("_bt").over(before), F.lit(0)))
              .drop("_bt"))
    inside = (Window.partitionBy(*keys, "_b").orderBy("_x", "_o")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at_points = (sweep.withColumn("_run", F.sum("_w").over(inside)).where(F.col("_o") == _POINT)
                 .join(prefix, keys + ["_b"])
                 .select(*keys, "_x", (F.col("_before") + F.col("_run")).alias(out)))
    return (points.withColumn("_x", F.col(point).cast("double"))
            .join(at_points, keys + ["_x"], "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint"))
            .drop("_x"))
