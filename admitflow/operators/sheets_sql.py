"""Reference SQL for the rank-sheet queries (DuckDB dialect)."""

from admitflow.reference_sql import request_track_sql, sheet_track_sql

CLEAN_SHEETS = f"""
SELECT region, exam_year, track, score, sum(head_count) AS head_count
FROM (SELECT region, exam_year, {sheet_track_sql('track')} AS track, score, head_count
      FROM (SELECT DISTINCT * FROM rank_sheets WHERE score IS NOT NULL) d) t
WHERE track IS NOT NULL
GROUP BY region, exam_year, track, score
"""

RANKED_SHEETS = f"""
SELECT *, sum(head_count) OVER (PARTITION BY region, exam_year, track ORDER BY score DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS score_rank
FROM ({CLEAN_SHEETS}) c
"""

RANK_FROM_COUNTS = f"SELECT region, exam_year, track, score, head_count, score_rank FROM ({RANKED_SHEETS}) r"

RANK_SHEET_CHECK = f"""
SELECT DISTINCT l.region, l.exam_year, l.track, l.score, l.listed, r.score_rank AS computed
FROM (SELECT region, exam_year, {sheet_track_sql('track')} AS track, score, cumulative AS listed
      FROM rank_sheets WHERE score IS NOT NULL) l
JOIN ({RANKED_SHEETS}) r USING (region, exam_year, track, score)
WHERE l.listed IS DISTINCT FROM r.score_rank
"""

SCORE_HISTOGRAM = f"""
SELECT region, exam_year, track, score_bin, students,
       row_number() OVER (PARTITION BY region, exam_year, track ORDER BY score_bin DESC) AS bin_order
FROM (SELECT region, exam_year, track, CAST(floor(score / 5.0) * 5 AS BIGINT) AS score_bin,
             sum(head_count) AS students
      FROM ({CLEAN_SHEETS}) c WHERE score >= 300
      GROUP BY region, exam_year, track, score_bin) b
"""


def _rank_of(region: str, year: str, track: str, score: str) -> str:
    """Candidates at or above ``score`` in the sheet; 0 above the top, null without a sheet."""
    return f"""(CASE WHEN {score} IS NULL THEN NULL
      WHEN NOT EXISTS (SELECT 1 FROM ({CLEAN_SHEETS}) s0 WHERE s0.region = {region}
                       AND s0.exam_year = {year} AND s0.track = {track}) THEN NULL
      ELSE coalesce((SELECT sum(s1.head_count) FROM ({CLEAN_SHEETS}) s1 WHERE s1.region = {region}
                     AND s1.exam_year = {year} AND s1.track = {track} AND s1.score >= {score}), 0)
      END)"""


CUTOFF_RANK_ASOF = f"""
SELECT region, exam_year, track, school_name, major_name, cutoff_score,
       CAST({_rank_of('c.region', 'c.exam_year', 'c.track', 'c.cutoff_score')} AS BIGINT) AS score_rank
FROM (SELECT region, exam_year, {sheet_track_sql('track')} AS track, school_name, major_name,
             cutoff_score FROM cutoff_rows) c
WHERE track IS NOT NULL
"""

EQUAL_RANK_SCORE = f"""
SELECT r.region, r.track, r.exam_year, r.score, r.score_rank,
       (SELECT max(p.score) FROM ({RANKED_SHEETS}) p WHERE p.region = r.region AND p.track = r.track
          AND p.exam_year = r.exam_year - 1 AND p.score_rank >= r.score_rank) AS prior_year_score
FROM ({RANKED_SHEETS}) r
WHERE EXISTS (SELECT 1 FROM ({CLEAN_SHEETS}) q WHERE q.region = r.region AND q.track = r.track
              AND q.exam_year = r.exam_year - 1)
"""

APPLICANT_EQUAL_SCORE = f"""
SELECT a.request_id,
       (SELECT max(p.score) FROM ({RANKED_SHEETS}) p WHERE p.region = a.region
          AND p.track = a.track_key AND p.exam_year = a.exam_year - 1
          AND p.score_rank >= a.student_rank) AS prior_year_score
FROM (SELECT *, {request_track_sql('track')} AS track_key FROM applicants) a
"""

APPLICANT_PERCENTILE = f"""
SELECT a.request_id, t.total, CAST(100 AS DOUBLE) * a.student_rank / t.total AS percentile
FROM (SELECT *, {request_track_sql('track')} AS track_key FROM applicants) a
LEFT JOIN (SELECT region, exam_year, track, sum(head_count) AS total FROM ({CLEAN_SHEETS}) c
           GROUP BY region, exam_year, track) t
  ON t.region = a.region AND t.exam_year = a.exam_year AND t.track = a.track_key
"""

CUTOFF_TREND = f"""
WITH y AS (
  SELECT region, track, school_name, major_name, exam_year, min(cutoff_score) AS score
  FROM (SELECT region, {sheet_track_sql('track')} AS track, school_name, major_name, exam_year,
               cutoff_score FROM cutoff_rows) c
  WHERE track IS NOT NULL AND cutoff_score IS NOT NULL
  GROUP BY region, track, school_name, major_name, exam_year),
r AS (SELECT y.*, CAST({_rank_of('y.region', 'y.exam_year', 'y.track', 'y.score')} AS BIGINT) AS score_rank
      FROM y)
SELECT a.region, a.track, a.school_name, a.major_name, a.exam_year, a.score, b.score AS prior_score,
       a.score_rank, b.score_rank AS prior_rank, a.score_rank - b.score_rank AS rank_change
FROM r a JOIN r b
  ON a.region = b.region AND a.track = b.track AND a.school_name = b.school_name
 AND a.major_name = b.major_name AND a.exam_year = b.exam_year + 1
"""

REGION_YEAR_OVERVIEW = """
WITH p AS (SELECT region, exam_year, count(*) AS plan_lines, sum(seats) AS seats
           FROM plan_rows GROUP BY region, exam_year),
a AS (SELECT region, exam_year, count(*) AS requests FROM applicants GROUP BY region, exam_year),
s AS (SELECT region, exam_year, sum(head_count) AS candidates
      FROM (SELECT DISTINCT * FROM rank_sheets WHERE score IS NOT NULL) d GROUP BY region, exam_year)
SELECT p.region, p.exam_year, p.plan_lines, p.seats, coalesce(a.requests, 0) AS requests,
       s.candidates
FROM p LEFT JOIN a USING (region, exam_year) LEFT JOIN s USING (region, exam_year)
"""

REQUEST_VOLUME_HOURLY = """
SELECT region, date_trunc('hour', submitted_at) AS window_start, count(*) AS requests
FROM applicants GROUP BY region, window_start
"""

QUERIES = {
    "rank_from_counts": RANK_FROM_COUNTS,
    "rank_sheet_check": RANK_SHEET_CHECK,
    "score_histogram": SCORE_HISTOGRAM,
    "cutoff_rank_asof": CUTOFF_RANK_ASOF,
    "equal_rank_score": EQUAL_RANK_SCORE,
    "applicant_equal_score": APPLICANT_EQUAL_SCORE,
    "applicant_percentile": APPLICANT_PERCENTILE,
    "cutoff_trend": CUTOFF_TREND,
}
