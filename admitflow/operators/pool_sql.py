"""Reference SQL for the programme-pool queries (DuckDB dialect)."""

from admitflow.reference_sql import coerce_rank_sql, request_track_sql

RANKED_POOL = f"""
SELECT *, {request_track_sql('track')} AS track_key, {coerce_rank_sql('prior_rank_raw')} AS prior_rank
FROM pool_rows
"""

VALID_RANKED = f"""
SELECT * EXCLUDE (track), track_key AS track FROM ({RANKED_POOL}) r
WHERE track_key IS NOT NULL AND major_name IS NOT NULL AND prior_rank IS NOT NULL
"""

COERCE_RANK = f"SELECT pool_row_id, prior_rank FROM ({RANKED_POOL}) r"

RANK_BAND = f"""
SELECT pool_row_id, prior_rank FROM ({RANKED_POOL}) r WHERE prior_rank BETWEEN 49000 AND 51000
"""

AVG_RANK_BY_MAJOR = f"""
SELECT region, exam_year, track, major_name, avg(prior_rank) AS avg_rank, count(*) AS programmes
FROM ({VALID_RANKED}) v GROUP BY region, exam_year, track, major_name
"""

TOP_PROGRAMMES_PER_MAJOR = f"""
SELECT pool_row_id, region, exam_year, track, major_name, prior_rank, place
FROM (SELECT *, row_number() OVER (PARTITION BY region, exam_year, track, major_name
                                   ORDER BY prior_rank, pool_row_id) AS place
      FROM ({VALID_RANKED}) v) t
WHERE place <= 3
"""

# The default request: the pool's first region, physics, in 2023.
STUDENT_SHORTLIST = f"""
WITH r AS ({RANKED_POOL})
SELECT pool_row_id, region, exam_year, track, school_code, school_name, major_code, major_name,
       prior_rank, seats, tuition,
       row_number() OVER (ORDER BY major_name ASC NULLS LAST, prior_rank, pool_row_id) AS list_position
FROM r
WHERE region = (SELECT min(region) FROM pool_rows) AND exam_year = 2023 AND track_key = 'physics' AND prior_rank BETWEEN 49000 AND 51000
"""

SHORTLIST_MAJOR_SUMMARY = f"""
SELECT major_name, avg_rank, programmes,
       row_number() OVER (ORDER BY avg_rank, major_name) AS major_order
FROM (SELECT major_name, avg(prior_rank) AS avg_rank, count(*) AS programmes
      FROM ({STUDENT_SHORTLIST}) s WHERE major_name IS NOT NULL GROUP BY major_name) m
"""

QUERIES = {
    "coerce_rank": COERCE_RANK,
    "rank_band": RANK_BAND,
    "avg_rank_by_major": AVG_RANK_BY_MAJOR,
    "top_programmes_per_major": TOP_PROGRAMMES_PER_MAJOR,
    "student_shortlist": STUDENT_SHORTLIST,
    "shortlist_major_summary": SHORTLIST_MAJOR_SUMMARY,
}
