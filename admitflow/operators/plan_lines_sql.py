"""Reference SQL for the enrolment-plan queries (DuckDB dialect)."""

from admitflow.operators.directory_sql import SCHOOL_DIRECTORY
from admitflow.reference_sql import sheet_track_sql, strip_brackets_sql

ELIGIBLE_WHERE = "plan_kind = '非定向' AND batch = '本科批'"

# Plan lines per track: a label containing 物理 goes to physics, 历史 to history.
SPLIT_ROWS = """
SELECT *, 'physics' AS track FROM plan_rows WHERE contains(track_label, '物理')
UNION ALL
SELECT *, 'history' AS track FROM plan_rows WHERE contains(track_label, '历史')
"""

ELIGIBLE_SPLIT_ROWS = f"SELECT * FROM ({SPLIT_ROWS}) s WHERE {ELIGIBLE_WHERE}"

CUTOFFS_BY_PLAN_YEAR = f"""
SELECT region, {sheet_track_sql('track')} AS track, exam_year + 1 AS plan_year, school_name,
       major_name, cutoff_score
FROM cutoff_rows
"""

SHEET_LINES = f"""
SELECT region, exam_year, {sheet_track_sql('track')} AS track, score, cumulative
FROM rank_sheets WHERE score IS NOT NULL
"""

ELIGIBLE_PLANS = f"SELECT plan_row_id FROM plan_rows WHERE {ELIGIBLE_WHERE}"

SPLIT_TRACKS = f"SELECT plan_row_id, track FROM ({SPLIT_ROWS}) s"

STRIP_BRACKETS = f"SELECT plan_row_id, {strip_brackets_sql('school_name')} AS bare_name FROM plan_rows"

FEE_LABEL = "SELECT plan_row_id, tuition || '（' || years || '年）' AS fee_label FROM plan_rows"

JOIN_SCHOOL = f"""
SELECT p.plan_row_id, d.province, d.city, d.tier
FROM plan_rows p LEFT JOIN ({SCHOOL_DIRECTORY}) d
  ON d.school_name = {strip_brackets_sql('p.school_name')}
"""

JOIN_CUTOFF = f"""
SELECT s.plan_row_id, s.track, c.cutoff_score
FROM ({SPLIT_ROWS}) s LEFT JOIN ({CUTOFFS_BY_PLAN_YEAR}) c
  ON s.region = c.region AND s.track = c.track AND s.exam_year = c.plan_year
 AND s.school_name = c.school_name AND s.major_name = c.major_name
"""

JOIN_RANK = f"""
SELECT c.region, c.exam_year, c.track, c.school_name, c.major_name, c.cutoff_score,
       r.cumulative AS prior_rank
FROM (SELECT region, exam_year, {sheet_track_sql('track')} AS track, school_name, major_name,
             cutoff_score FROM cutoff_rows) c
LEFT JOIN ({SHEET_LINES}) r
  ON c.region = r.region AND c.exam_year = r.exam_year AND c.track = r.track
 AND c.cutoff_score = r.score
"""

UNMATCHED_SCHOOLS = f"""
SELECT bare_name, count(*) AS plan_lines
FROM (SELECT {strip_brackets_sql('school_name')} AS bare_name FROM plan_rows
      WHERE {ELIGIBLE_WHERE} AND school_name IS NOT NULL) p
WHERE NOT EXISTS (SELECT 1 FROM ({SCHOOL_DIRECTORY}) d WHERE d.school_name = p.bare_name)
GROUP BY bare_name
"""

DUPLICATE_CUTOFF_KEYS = f"""
SELECT region, exam_year, track, school_name, major_name, count(*) AS row_count,
       count(DISTINCT cutoff_score) AS distinct_scores, min(cutoff_score) AS min_score,
       max(cutoff_score) AS max_score
FROM (SELECT region, exam_year, {sheet_track_sql('track')} AS track, school_name, major_name,
             cutoff_score FROM cutoff_rows) c
WHERE track IS NOT NULL
GROUP BY region, exam_year, track, school_name, major_name
HAVING count(*) >= 2
"""

NEW_PROGRAMMES = f"""
WITH g AS (
  SELECT region, exam_year, track, school_name, major_name, count(*) AS plan_lines
  FROM ({ELIGIBLE_SPLIT_ROWS}) s
  WHERE school_name IS NOT NULL AND major_name IS NOT NULL
  GROUP BY region, exam_year, track, school_name, major_name)
SELECT * FROM g
WHERE NOT EXISTS (
  SELECT 1 FROM ({CUTOFFS_BY_PLAN_YEAR}) c
  WHERE c.region = g.region AND c.track = g.track AND c.plan_year = g.exam_year
    AND c.school_name = g.school_name AND c.major_name = g.major_name)
"""

SEATS_BY_SCHOOL = f"""
SELECT region, exam_year, track, school_code, count(*) AS plan_lines, sum(seats) AS seats
FROM ({ELIGIBLE_SPLIT_ROWS}) s WHERE school_code IS NOT NULL
GROUP BY region, exam_year, track, school_code
"""

SEAT_CHANGES = f"""
WITH y AS (
  SELECT region, track, school_code, major_code, exam_year, sum(seats) AS seats
  FROM ({ELIGIBLE_SPLIT_ROWS}) s
  WHERE school_code IS NOT NULL AND major_code IS NOT NULL
  GROUP BY region, track, school_code, major_code, exam_year)
SELECT a.region, a.track, a.school_code, a.major_code, a.exam_year, a.seats,
       b.seats AS prior_seats, a.seats - b.seats AS seat_change
FROM y a JOIN y b
  ON a.region = b.region AND a.track = b.track AND a.school_code = b.school_code
 AND a.major_code = b.major_code AND a.exam_year = b.exam_year + 1
"""

PREPARED_PLANS = f"""
SELECT s.plan_row_id, s.track, s.region, s.exam_year, s.school_code, s.school_name, s.major_code,
       s.major_name, s.note, s.elective, s.seats, s.tuition || '（' || s.years || '年）' AS fee_label,
       d.province, d.city, nullif(d.tier, '') AS tier
FROM ({ELIGIBLE_SPLIT_ROWS}) s
LEFT JOIN ({SCHOOL_DIRECTORY}) d ON d.school_name = {strip_brackets_sql('s.school_name')}
"""

ENRICHED_PLANS = f"""
SELECT p.*, c.cutoff_score, r.cumulative AS prior_rank
FROM ({PREPARED_PLANS}) p
LEFT JOIN ({CUTOFFS_BY_PLAN_YEAR}) c
  ON p.region = c.region AND p.track = c.track AND p.exam_year = c.plan_year
 AND p.school_name = c.school_name AND p.major_name = c.major_name
LEFT JOIN ({SHEET_LINES}) r
  ON r.region = p.region AND r.track = p.track AND r.exam_year = p.exam_year - 1
 AND r.score = c.cutoff_score
"""

DATASET_LOAD = "SELECT * FROM plan_rows"

WORKBOOK_SCAN = """
SELECT source_file AS path, row_no, school_code, school_name, province, city, is_capital, is_985,
       is_211, is_dfc, major_name, CAST(seats AS VARCHAR) AS seats
FROM school_listings
"""

TIER_RANK_SUMMARY = f"""
SELECT region, exam_year, track, tier, count(*) AS plan_rows, min(prior_rank) AS best_rank,
       avg(prior_rank) AS avg_rank, max(prior_rank) AS worst_rank
FROM ({ENRICHED_PLANS}) e WHERE prior_rank IS NOT NULL
GROUP BY region, exam_year, track, tier
"""

TIER_CUTOFF_BANDS = f"""
SELECT region, exam_year, track, tier, quantile_disc(prior_rank, 0.1) AS p10,
       quantile_disc(prior_rank, 0.9) AS p90
FROM ({ENRICHED_PLANS}) e WHERE prior_rank IS NOT NULL
GROUP BY region, exam_year, track, tier
"""

PLAN_LINE_DUPLICATES = """
SELECT plan_row_id, source_file, row_no, before_id AS repeated_row_id FROM (
  SELECT plan_row_id, source_file, row_no, line, lag(line) OVER w AS before, lag(plan_row_id) OVER w AS before_id
  FROM (SELECT plan_row_id, source_file, row_no,
               to_json([region, CAST(exam_year AS VARCHAR), school_code, school_name, major_code, major_name,
                        plan_kind, batch, track_label, tuition, years, note, elective, CAST(seats AS VARCHAR)]) AS line
        FROM plan_rows)
  WINDOW w AS (PARTITION BY source_file ORDER BY row_no NULLS FIRST, plan_row_id)
) WHERE line = before
"""

SCHOOL_SEAT_SHARES = f"""
SELECT region, exam_year, track, school_code, CAST(seats AS BIGINT) AS seats,
       seats / nullif(sum(seats) OVER (PARTITION BY region, exam_year, track), 0) AS share
FROM (SELECT region, exam_year, track, school_code, coalesce(sum(seats), 0) AS seats
      FROM ({ELIGIBLE_SPLIT_ROWS}) s GROUP BY ALL)
"""

QUERIES = {
    "eligible_plans": ELIGIBLE_PLANS,
    "split_tracks": SPLIT_TRACKS,
    "strip_brackets": STRIP_BRACKETS,
    "fee_label": FEE_LABEL,
    "join_school": JOIN_SCHOOL,
    "join_cutoff": JOIN_CUTOFF,
    "join_rank": JOIN_RANK,
    "unmatched_schools": UNMATCHED_SCHOOLS,
    "duplicate_cutoff_keys": DUPLICATE_CUTOFF_KEYS,
    "new_programmes": NEW_PROGRAMMES,
    "seats_by_school": SEATS_BY_SCHOOL,
    "seat_changes": SEAT_CHANGES,
    "plan_preparation": PREPARED_PLANS,
    "plan_enrichment": ENRICHED_PLANS,
    "plan_refresh_all": ENRICHED_PLANS,
    "dataset_publish": ENRICHED_PLANS,
    "dataset_load": DATASET_LOAD,
    "tier_rank_summary": TIER_RANK_SUMMARY,
    "tier_cutoff_bands": TIER_CUTOFF_BANDS,
    "plan_line_duplicates": PLAN_LINE_DUPLICATES,
    "school_seat_shares": SCHOOL_SEAT_SHARES,
}
