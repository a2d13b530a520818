"""The bucketed band join and the as-of rank lookups against brute force."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

KEYS = st.sampled_from(["a", "b", None])
SMALL = st.one_of(st.none(), st.integers(-50, 400))

points_st = st.lists(st.tuples(st.integers(0, 10**6), KEYS, SMALL), max_size=40)
intervals_st = st.lists(st.tuples(st.integers(0, 10**6), KEYS, SMALL, SMALL), max_size=20)
SLOW = settings(max_examples=25, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


sheet_st = st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from([2020, 2021]),
                              st.sampled_from(["物理", "理科", "历史", " 物理", "其他"]),
                              st.one_of(st.none(), st.integers(140, 160)),
                              st.integers(0, 5)), max_size=40)


def _clean(sheet_rows):
    """Brute force: distinct rows with a score, tracks normalised, counts summed."""
    norm = {"物理": "physics", "理科": "physics", "理": "physics", "历史": "history",
            "文科": "history", "文": "history"}
    counts = Counter()
    for region, year, track, score, n in set(sheet_rows):
        t = norm.get(track.strip())
        if score is not None and t is not None:
            counts[(region, year, t, score)] += n
    return counts


def _rank(counts, region, year, track, score):
    sheet = {s: n for (r, y, t, s), n in counts.items() if (r, y, t) == (region, year, track)}
    if score is None or not sheet:
        return None
    return sum(n for s, n in sheet.items() if s >= score)


def _sheet_df(spark, rows):
    full = [(r, y, t, s, n, None) for r, y, t, s, n in rows]
    return spark.createDataFrame(full, "region string, exam_year int, track string, score long, "
                                       "head_count long, cumulative long")


@SLOW
@given(points=points_st, intervals=intervals_st, width=st.sampled_from([1, 7, 64, 1000]))
def test_covering_counts_equal_pair_counts(spark, points, intervals, width):
    from admitflow.operators.coverage import covering_counts

    pts = spark.createDataFrame(points, "pid long, k string, v long")
    ivs = spark.createDataFrame(intervals, "iid long, k string, lo long, hi long")
    got = Counter(tuple(r) for r in covering_counts(pts, ivs, ["k"], "v", "lo", "hi", width)
                  .select("pid", "k", "v", "covering").collect())
    want = Counter((pid, pk, v, sum(1 for _i, ik, lo, hi in intervals
                                    if ik is not None and ik == pk and None not in (lo, hi, v)
                                    and lo <= v <= hi))
                   for pid, pk, v in points)
    assert got == want


@given(values=st.lists(st.integers(-3, 12), max_size=40), queries=st.lists(st.tuples(st.integers(0, 40), st.integers(-5, 14)), max_size=20))
def test_values_below_a_limit_among_the_first(values, queries):
    import numpy as np

    from admitflow.operators.band_counts import below_both

    first = np.array([min(n, len(values)) for n, _ in queries], np.int64)
    limit = np.array([v for _, v in queries], np.float64)
    got = below_both(np.array(values, np.float64), first, limit)
    assert got.tolist() == [sum(v < at for v in values[:n]) for n, at in zip(first, limit)]


def test_band_counts_over_many_short_ranges(spark, small):
    from admitflow.operators.band_counts import count_in_bands
    from admitflow.schemas import read_table

    applicants, pool = (read_table(spark, small, t) for t in ("applicants", "pool_rows"))
    once, split = ({tuple(r) for r in count_in_bands(applicants, pool, *limits).collect()} for limits in ((), (40, 7)))
    assert once == split and max(r[3] for r in once) > 5
