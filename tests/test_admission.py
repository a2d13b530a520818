"""Simulated admission against students choosing one after another."""

import os
import random
from collections import defaultdict

import pytest

from admitflow.operators.admission import simulate_admission
from admitflow.operators.cohort import keyed_requests, latest_requests, ranked_pool
from admitflow.schemas import SCHEMAS, read_table

REQUEST = ("request_id", "student_id", "region", "exam_year", "track", "student_rank", "best_rank", "worst_rank")


def one_after_another(applicants, pool):
    programmes = defaultdict(list)
    for p in ranked_pool(pool).collect():
        if p.track_key and p.prior_rank is not None and (p.seats or 0) > 0:
            programmes[p.region, p.exam_year, p.track_key].append([p.prior_rank, p.pool_row_id, p.seats])
    for found in programmes.values():
        found.sort()
    got = {}
    students = keyed_requests(latest_requests(applicants)).collect()
    for s in sorted(students, key=lambda s: (s.student_rank is None, s.student_rank, s.request_id)):
        got[s.student_id] = (s.request_id, None, None)
        if None in (s.student_rank, s.best_rank, s.worst_rank):
            continue
        for p in programmes[s.region, s.exam_year, s.track_key]:
            if s.best_rank <= p[0] <= s.worst_rank and p[2]:
                p[2] -= 1
                got[s.student_id] = (s.request_id, p[1], p[0])
                break
    return got


def result(df):
    rows = df.collect()
    found = {r.student_id: (r.request_id, r.pool_row_id, r.prior_rank) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_root, folder):
    applicants, pool = (read_table(spark, os.path.join(data_root, folder), t) for t in ("applicants", "pool_rows"))
    assert result(simulate_admission(applicants, pool)) == one_after_another(applicants, pool)


def test_seats_are_scarce_and_ranges_short(spark):
    """Made-up requests, a third of them for any programme at all, over many ranges."""
    random.seed(2)
    requests = []
    for i in range(400):
        best = random.randrange(1, 900)
        band = (1, 10**12) if i % 3 == 0 else (best, best + random.randrange(-5, 300))
        rank = random.choice([None, *range(1, 300)])
        requests.append((i, i // 2 if i < 40 else i, random.choice("aaaab"), 2024, random.choice(["理", "理", "综合"]), rank, *band))
    applicants = spark.createDataFrame(
        [dict(zip(REQUEST, r)) | {"student_name": None, "submitted_at": None} for r in requests], SCHEMAS["applicants"])
    programmes = [{"pool_row_id": i, "region": random.choice("aab"), "exam_year": 2024, "track": "physics", "school_code": None,
                   "school_name": None, "major_code": None, "major_name": None, "seats": random.choice([None, 0, 1, 1, 2, 3]),
                   "prior_rank_raw": random.choice(["新增", *map(str, range(1, 1200, 7))]), "tuition": None} for i in range(150)]
    pool = spark.createDataFrame(programmes, SCHEMAS["pool_rows"])
    want = one_after_another(applicants, pool)
    assert len({v[1] for v in want.values()}) > 40
    assert result(simulate_admission(applicants, pool)) == want
    assert result(simulate_admission(applicants, pool, range_rows=120)) == want


def test_nobody_asks_or_nothing_is_offered(spark, small):
    applicants, pool = (read_table(spark, small, t) for t in ("applicants", "pool_rows"))
    assert simulate_admission(applicants.limit(0), pool).count() == 0
    assert {v[1] for v in result(simulate_admission(applicants, pool.limit(0))).values()} == {None}
