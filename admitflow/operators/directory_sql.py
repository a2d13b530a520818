"""Reference SQL for the school-directory queries (DuckDB dialect)."""

from admitflow.reference_sql import trim_sql

SOURCE_ORDER = f"(CASE {trim_sql('track_file')} WHEN '历史' THEN 0 WHEN '物理' THEN 1 END)"

LISTING_COLUMNS = ("source_file, row_no, region, exam_year, track_file, school_code, school_name, "
                   "province, city, is_capital, is_985, is_211, is_dfc, major_name, seats")

CITY_LABEL = "(CASE WHEN is_capital = '是' THEN city || '（省会）' ELSE city END)"
TIER_TAGS = ("concat_ws(',', CASE WHEN is_985 = '是' THEN '985' END, "
             "CASE WHEN is_211 = '是' THEN '211' END, CASE WHEN is_dfc = '是' THEN '双一流' END)")

UNION_LISTINGS = f"""
SELECT source_file, row_no, source_order,
       row_number() OVER (ORDER BY source_order ASC NULLS LAST, source_file ASC NULLS LAST,
                          row_no ASC) AS listing_order
FROM (SELECT *, {SOURCE_ORDER} AS source_order FROM school_listings) t
"""

FIRST_PER_SCHOOL = f"""
SELECT {LISTING_COLUMNS}
FROM (SELECT *, row_number() OVER (PARTITION BY school_name
                                   ORDER BY coalesce({SOURCE_ORDER}, 2), source_file, row_no) AS rn
      FROM school_listings WHERE school_name IS NOT NULL) t
WHERE rn = 1
"""

SCHOOL_DIRECTORY = f"""
SELECT school_name, province, {CITY_LABEL} AS city, {TIER_TAGS} AS tier
FROM ({FIRST_PER_SCHOOL}) f
"""

SCHOOL_LABELS = f"""
SELECT source_file, row_no, {CITY_LABEL} AS city_label, {TIER_TAGS} AS tier FROM school_listings
"""

_ATTRIBUTES = ("province", "city", "is_capital", "is_985", "is_211", "is_dfc")
_LONG = " UNION ALL ".join(
    f"SELECT school_name, '{c}' AS column_name, {c} AS value FROM school_listings "
    f"WHERE school_name IS NOT NULL" for c in _ATTRIBUTES)

SCHOOL_ATTRIBUTE_CONFLICTS = f"""
WITH long AS ({_LONG}),
values_per_column AS (
  SELECT school_name, column_name,
         count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values
  FROM long GROUP BY school_name, column_name),
row_counts AS (
  SELECT school_name, count(*) AS row_count FROM school_listings
  WHERE school_name IS NOT NULL GROUP BY school_name)
SELECT v.school_name, v.column_name, v.distinct_values, r.row_count
FROM values_per_column v JOIN row_counts r USING (school_name)
WHERE v.distinct_values > 1
"""

TIER_SUMMARY = f"""
SELECT province, tier, count(*) AS schools FROM ({SCHOOL_DIRECTORY}) d GROUP BY province, tier
"""

QUERIES = {
    "union_listings": UNION_LISTINGS,
    "first_per_school": FIRST_PER_SCHOOL,
    "school_directory_build": SCHOOL_DIRECTORY,
    "sql_table_replace": SCHOOL_DIRECTORY,
    "school_labels": SCHOOL_LABELS,
    "school_attribute_conflicts": SCHOOL_ATTRIBUTE_CONFLICTS,
    "tier_summary": TIER_SUMMARY,
}
