"""Reference SQL (DuckDB dialect) for ranked lexical search, over ``documents`` and ``benchmark``."""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _terms(table: str, key: str) -> str:
    return (f"SELECT {key}, unnest(regexp_extract_all(translate(text, '{UPPER}', '{LOWER}'), "
            rf"'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM {table}")


BEST_DOCUMENTS = f"""
WITH words AS ({_terms('documents', 'doc_id')}),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
whole AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
asked AS (SELECT item_id, term, count(*) AS repeats
          FROM ({_terms('(SELECT DISTINCT item_id, text FROM benchmark)', 'item_id')}) b GROUP BY item_id, term),
times AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY doc_id, term),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
            FROM times, whole GROUP BY term, docs),
scores AS (SELECT item_id, doc_id, sum(repeats * weight * ((1000000000 * tf)
                  // (1000 * tf + 8 * (25 + (75 * n * docs) // terms))))::BIGINT AS score
           FROM asked JOIN times USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), whole
           GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS place, doc_id, score
FROM scores WHERE score > 0 QUALIFY place <= 10
"""
