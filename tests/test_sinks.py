"""Publishing: tables replaced, SQL tables recreated, reports rendered exactly."""

import pytest
from admitflow.plans import catalog, shortlists
from admitflow.sinks.tables import embedded_database_url, read_sql_table, replace_sql_table
from admitflow.sources.workbooks import scan_workbooks


def test_sql_table_is_dropped_and_recreated(spark, small):
    url = embedded_database_url(spark, "t")
    first = catalog.sql_table_replace(spark, small, url=url).collect()
    # A different table under the same name, then the directory again.
    replace_sql_table(spark.createDataFrame([(1,)], "x int"), url, "school_info")
    again = catalog.sql_table_replace(spark, small, url=url).collect()
    assert sorted(first) == sorted(again)
    assert len({r.school_name for r in again}) == len(again)
    assert "" in {r.tier for r in again}
    assert read_sql_table(spark, url, "school_info").count() == len(again)


def test_publish_replaces_earlier_rows(spark, small, tmp_path):
    out = str(tmp_path / "pub")
    first = catalog.dataset_publish(spark, small, out_dir=out).count()
    second = catalog.dataset_publish(spark, small, out_dir=out).count()
    assert first == second > 0


def test_workbook_export_writes_one_file_per_request(spark, small, tmp_path):
    out = str(tmp_path / "export")
    files = shortlists.workbook_export(spark, small, out_dir=out).collect()
    assert len(files) == len({r.request_id for r in files}) == matched_requests(spark, small)
    for r in files:
        assert (tmp_path / "export" / "workbooks" / r.file_name).is_file()
    assert scan_workbooks(spark, f"{out}/workbooks").count() == sum(r.data_rows for r in files)


def matched_requests(spark, root):
    return shortlists.cohort_band_join(spark, root).select("request_id").distinct().count()


def test_html_report_writes_one_file_per_request(spark, small, tmp_path):
    reports = shortlists.html_report(spark, small, out_dir=str(tmp_path)).collect()
    written = {int(p.stem.rsplit("-", 1)[1]): p.read_text() for p in (tmp_path / "reports").glob("*.html")}
    assert written == {r.request_id: r.html for r in reports}
    assert len(reports) == matched_requests(spark, small)


def test_stored_reports_keep_shared_rows_once(spark, tmp_path):
    """Sixty long reports of nearly the same programmes are stored in a tenth of their text."""
    programmes = spark.range(500).selectExpr(
        "id AS pool_row_id", "'甲省' AS region", "2023 AS exam_year", "'物理' AS track", "sha2(string(id), 256) AS school_name",
        "string(id) AS prior_rank_raw")
    requests = spark.range(60).selectExpr(
        "id AS request_id", "'甲省' AS region", "2023 AS exam_year", "'物理' AS track", "id AS best_rank", "450 + id DIV 2 AS worst_rank")
    programmes.write.parquet(str(tmp_path / "pool_rows.parquet"))
    requests.write.parquet(str(tmp_path / "applicants.parquet"))
    reports = shortlists.html_report(spark, str(tmp_path), out_dir=str(tmp_path)).collect()
    assert sorted(r.html.count("<tr>") - 1 for r in reports) == sorted(450 + i // 2 - i + 1 for i in range(60))
    stored = sum(p.stat().st_size for p in (tmp_path / "reports_table").glob("*.parquet"))
    assert stored < sum(len(r.html.encode()) for r in reports) / 10


def test_missing_listing_column_is_named(spark, small, tmp_path):
    listings = spark.read.parquet(f"{small}/school_listings.parquet")
    listings.drop("is_985").write.parquet(str(tmp_path / "school_listings.parquet"))
    with pytest.raises(ValueError, match="is_985"):
        catalog.school_directory_build(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    with pytest.raises(ValueError, match="is_985"):
        catalog.plan_refresh_all(spark, str(tmp_path), out_dir=str(tmp_path / "out"))


def test_null_safe_enrichment_matches_missing_keys(spark):
    from admitflow.operators.plan_lines import enrich_plans

    prepared = spark.createDataFrame(
        [(1, "physics", "甲省", 2024, None, "甲大学", None, "数学", None, None, 3, None, None, None, None)],
        "plan_row_id long, track string, region string, exam_year int, school_code string, "
        "school_name string, major_code string, major_name string, note string, elective string, "
        "seats long, fee_label string, province string, city string, tier string")
    cutoffs = spark.createDataFrame([("甲省", 2023, "物理", "甲大学", "数学", None)],
                                    "region string, exam_year int, track string, school_name string, "
                                    "major_name string, cutoff_score long")
    sheets = spark.createDataFrame([("甲省", 2023, "物理", None, 100, None)],
                                   "region string, exam_year int, track string, score long, "
                                   "head_count long, cumulative long")
    plain = enrich_plans(prepared, cutoffs, sheets).collect()
    assert [(r.cutoff_score, r.prior_rank) for r in plain] == [(None, None)]
    safe = enrich_plans(prepared, cutoffs, sheets, null_safe=True).count()
    assert safe == 1


def test_catalog_refresh_twice_leaves_the_same_tables(spark, small, tmp_path):
    from tests.multiset import spark_rows

    out = str(tmp_path / "catalog")
    first = spark_rows(catalog.plan_refresh_all(spark, small, out_dir=out))
    tables = ["school_info", "prepared_plans", "enriched_plans", "scraped_scores"]
    before = {t: spark_rows(spark.read.parquet(f"{out}/{t}")) for t in tables}
    second = spark_rows(catalog.plan_refresh_all(spark, small, out_dir=out))
    after = {t: spark_rows(spark.read.parquet(f"{out}/{t}")) for t in tables}
    assert first == second
    assert before == after
    assert any(p.name.endswith(".xlsx") for p in (tmp_path / "catalog" / "workbooks").iterdir())


def test_cohort_export_writes_a_workbook_and_a_report_per_request(spark, small, tmp_path):
    from collections import Counter

    out = str(tmp_path / "cohort")
    rows = shortlists.cohort_shortlist_export(spark, small, out_dir=out).collect()
    per_request = Counter(r.request_id for r in rows)
    books, reports = (sorted(int(p.stem.rsplit("-", 1)[1]) for p in (tmp_path / "cohort" / kind).glob("志愿*"))
                      for kind in ("workbooks", "reports"))
    assert books == reports == sorted(per_request)
    # Positions run 1..n within each request.
    positions = {}
    for r in rows:
        positions.setdefault(r.request_id, []).append(r.list_position)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in positions.values())
    sheet_rows = scan_workbooks(spark, str(tmp_path / "cohort" / "workbooks")).count()
    assert sheet_rows == len(rows)


def test_student_shortlist_with_parameters(spark, small, tmp_path):
    out = str(tmp_path / "one")
    rows = shortlists.student_shortlist(spark, small, region="澄岚省", exam_year=2023, track_label=" 物理 ",
                                        rank_from=1, rank_to=10**7, student_name="林小雨",
                                        out_dir=out).collect()
    assert [r.list_position for r in rows] == list(range(1, len(rows) + 1))
    keys = [((r.major_name is None, r.major_name or ""), r.prior_rank, r.pool_row_id) for r in rows]
    assert keys == sorted(keys)
    assert {p.name for p in (tmp_path / "one" / "workbooks").iterdir()} == {"志愿2023-physics-林小雨.xlsx"}
    assert scan_workbooks(spark, str(tmp_path / "one" / "workbooks")).count() == len(rows)
    with pytest.raises(ValueError):
        shortlists.student_shortlist(spark, small, region="澄岚省", exam_year=2023, track_label="综合")
