"""Reference SQL for the score-page queries DuckDB can state (no HTML reading)."""

SCORE_PAGE_LATEST = """
SELECT url, page_id, fetched_at, fetches FROM (
  SELECT url, page_id, fetched_at, count(*) OVER (PARTITION BY url) AS fetches,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM score_pages) t
WHERE rn = 1
"""

QUERIES = {
    "score_page_latest": SCORE_PAGE_LATEST,
}
