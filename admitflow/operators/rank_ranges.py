"""The rank axis of every region, year and track, cut into ranges of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_ROWS = 50_000


def range_ends(ranks: DataFrame, keys: Sequence[str], range_rows: int) -> tuple[DataFrame, int]:
    """``keys`` and ``ends``, the upper ends of all ranges but the last, and the most ranges any key has.

    ``ranks`` have the keys and a ``rank``. About ``range_rows`` of them fall in
    a range, as few keys' ranks are equal; quantile sketches find the ends
    without sorting.
    """
    most = ranks.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    ranges = max(1, -(-most // range_rows))
    if ranges == 1:
        ends = F.array().cast("array<double>")
    else:
        # Keys with fewer rows take only every so many of the ends.
        step = F.floor(F.lit(ranges) / F.ceil(F.count(F.lit(1)) / range_rows))
        every = F.percentile_approx("rank", [i / ranges for i in range(1, ranges)], 100 * ranges)
        ends = F.array_distinct(F.filter(every, lambda end, i: (i + 1) % step == 0))
    return ranks.groupBy(*keys).agg(ends.alias("ends")), ranges


def range_of(rank: str) -> Column:
    """The number of the range that holds a rank, given ``ends`` in the same row."""
    return F.size(F.filter("ends", lambda end: end < F.col(rank)))
