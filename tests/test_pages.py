"""Page decoding, first-table reading and score-table cleaning."""

import datetime as dt
from admitflow.plans import scores

SUMMARY_HEAD = ("<table><tr><td colspan='5'>title</td></tr><tr><td>分数</td><td>p</td><td>pc</td>"
                "<td>h</td><td>hc</td></tr>")


def _pages(spark, bodies):
    """Made-up saved pages: (page_id, url, fetched day, body bytes)."""
    rows = [(pid, url, "甲省", 2024, dt.datetime(2024, 7, day), body) for pid, url, day, body in bodies]
    return spark.createDataFrame(rows, "page_id long, url string, region string, exam_year int, "
                                       "fetched_at timestamp, body binary")


def _summary(rows_html):
    return (SUMMARY_HEAD + rows_html + "</table>").encode("utf-8")


def test_decoding_matches_python_replacement(spark, small):
    decoded = scores.page_decode(spark, small).collect()
    raw = {r.page_id: bytes(r.body) for r in spark.read.parquet(f"{small}/score_pages.parquet").collect()}
    for r in decoded:
        want = raw[r.page_id].decode("utf-8", "replace")
        assert r.text == want
        assert r.bad_bytes == (want != raw[r.page_id].decode("utf-8", "ignore") or "�" in want)


def test_summary_pages_agree_with_rank_sheets(spark, small):
    """Published counts and sheets disagree only on the few dirty cells."""
    extracted = scores.score_table_extract(spark, small).count()
    mismatches = scores.page_rank_reconcile(spark, small).count()
    assert extracted > 0
    assert mismatches < extracted / 20
