"""Exports of band matches: the same documents as from a table of all matches, without shuffling one."""

from admitflow.operators import cohort as c
from admitflow.plans.shortlists import _shortlist_rows
from admitflow.schemas import read_table


def test_exports_shuffle_far_fewer_rows_than_matches(spark, odd):
    applicants, pool = read_table(spark, odd, "applicants"), read_table(spark, odd, "pool_rows")
    staged = _shortlist_rows(applicants, pool).stage({"id": "request_id"}, lambda df: [], c.shortlist_order())
    assert 4 * staged.count() < c.cohort_band_join(applicants, pool).count()
