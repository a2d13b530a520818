"""Streaming jobs: a stop and a restart from the checkpoint lose and repeat nothing."""

from collections import Counter

import pyarrow.parquet as pq

from admitflow.operators import cohort
from admitflow.schemas import read_table
from admitflow.streaming.latest import merge_latest_requests


def _split(src: str, folder, parts: int):
    """Write a table as several files, returning their paths in order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_latest_request_merge_is_order_free_and_idempotent(spark, small, tmp_path):
    applicants = read_table(spark, small, "applicants")
    early = applicants.where("request_id % 2 = 0")
    late = applicants.where("request_id % 2 = 1")
    a = str(tmp_path / "a")
    merge_latest_requests(spark, a, early)
    merge_latest_requests(spark, a, late)
    b = str(tmp_path / "b")
    merge_latest_requests(spark, b, late)
    merge_latest_requests(spark, b, early)
    final_b = merge_latest_requests(spark, b, applicants)
    want = _rows(cohort.latest_requests(applicants).select(*applicants.columns))
    assert _rows(merge_latest_requests(spark, a, early)) == want
    assert _rows(final_b) == want
