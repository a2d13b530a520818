"""Edge cases of the column functions, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from admitflow.functions.labels import city_label, export_file_name, fee_label, tier_tags
from admitflow.functions.numbers import (coerce_rank, count_text_ok, count_value, score_label_ok,
                                         score_label_value)
from admitflow.functions.text import html_escape, strip_brackets, trim_ws
from admitflow.functions.tracks import plan_tracks, request_track, sheet_track, validate_track


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_coerce_rank_accepts_only_decimal_numbers(spark):
    values = ["50231", " 50231 ", "50231.0", "5e4", "50,231", "50000d", "NaN", "inf", "—", "新增",
              "", None, "　49000\xa0", "-12", "+3.5E2"]
    want = [50231.0, 50231.0, 50231.0, 50000.0, None, None, None, None, None, None, None, None,
            49000.0, -12.0, 350.0]
    assert one_column(spark, values, coerce_rank) == want


@pytest.mark.parametrize("name,bare", [
    ("甲大学[公办](北校区)", "甲大学"),
    ("甲(北)学院", "甲学院"),
    ("甲(乙】", "甲"),
    ("甲(乙(丙))", "甲)"),
    ("甲(乙", "甲(乙"),
    ("甲 (乙)", "甲 "),
    ("甲（中外合作办学）", "甲"),
    ("【民办】甲", "甲"),
    ("甲(乙\n丙)", "甲(乙\n丙)"),
    (None, None),
])
def test_strip_brackets(spark, name, bare):
    assert one_column(spark, [name], strip_brackets) == [bare]


def test_trim_removes_unicode_white_space_only_at_the_ends(spark):
    values = ["　物理\xa0", " a　b ", "\n历史\t", "x", None]
    assert one_column(spark, values, trim_ws) == ["物理", "a　b", "历史", "x", None]


def test_request_tracks(spark):
    values = ["物理", " Physics ", "HISTORY", "文科", "首选历史", "理", "综合", "", None, "艺术"]
    want = ["physics", "physics", "history", "history", "history", "physics", None, None, None, None]
    assert one_column(spark, values, request_track) == want


def test_sheet_tracks_are_exact_after_trimming(spark):
    values = ["理科", " 物理", "历史 ", "文", "physics", "物理类"]
    assert one_column(spark, values, sheet_track) == ["physics", "physics", "history", "history",
                                                      None, None]


def test_plan_tracks(spark):
    values = ["物理或历史", "艺术类", "首选物理", "历史类", None]
    got = one_column(spark, values, plan_tracks)
    assert got == [["physics", "history"], [], ["physics"], ["history"], []]


def test_validate_track_rejects_unknown_labels():
    assert validate_track(" 理 ") == "physics"
    with pytest.raises(ValueError):
        validate_track("综合")


def test_fee_label(spark):
    df = spark.createDataFrame([("5000", "4"), (None, "4"), ("", "4"), ("5000.0", "4年"), ("5000", None)],
                               "tuition string, years string")
    got = [r[0] for r in df.select(fee_label()).collect()]
    assert got == ["5000（4年）", None, "（4年）", "5000.0（4年年）", None]


def test_city_label_and_tiers(spark):
    rows = [("甲市", "是", "是", "是", "是"), ("乙市", "否", "否", "是", None),
            ("乙市", None, "否", "否", "否"), (None, "是", " 是", "是 ", "")]
    df = spark.createDataFrame(rows, "city string, is_capital string, is_985 string, "
                                     "is_211 string, is_dfc string")
    got = [tuple(r) for r in df.select(city_label(), tier_tags()).collect()]
    assert got == [("甲市（省会）", "985,211,双一流"), ("乙市", "211"), ("乙市", ""), (None, "")]


def test_export_file_name(spark):
    # Made-up names with characters a file system rejects.
    rows = [(2024, "physics", " 林小雨 ", 7, 1), (2023, None, "a/b\\c:d*e?f\"g<h>i|j\x07k", 8, 2),
            (2022, "history", None, 9, 3), (2024, "physics", "李 四", 10, 4), (2024, "physics", "李 四", 10, 5)]
    df = spark.createDataFrame(rows, "exam_year int, track string, student_name string, student_id long, request_id long")
    got = [r[0] for r in df.select(export_file_name()).collect()]
    assert got == ["志愿2024-physics-林小雨-7-1.xlsx", "志愿2023-invalid-abcdefghijk-8-2.xlsx",
                   "志愿2022-history--9-3.xlsx", "志愿2024-physics-李 四-10-4.xlsx",
                   "志愿2024-physics-李 四-10-5.xlsx"]


def test_html_escape(spark):
    assert one_column(spark, ["a<b", "x&y>z", None], html_escape) == ["a&lt;b", "x&amp;y&gt;z", None]


def test_score_labels_and_counts(spark):
    labels = ["690及以上", "689", "６８８", "100及以下", "", None, "abc"]
    assert one_column(spark, labels, score_label_ok) == [True, True, True, False, False, False, False]
    assert one_column(spark, labels[:3], score_label_value) == [690, 689, 688]
    counts = ["", None, "12", "１２", "n/a", "1.5"]
    assert one_column(spark, counts, count_text_ok) == [True, True, True, True, False, False]
    assert one_column(spark, counts[:4], count_value) == [0, 0, 12, 12]
