"""Listing unions, keep-first and the required-column check, on rows built here."""

import pytest

from admitflow.operators.directory import first_per_school, school_directory, union_listings
from admitflow.schemas import require_columns

COLUMNS = ("source_file string, row_no long, track_file string, school_code string, "
           "school_name string, province string, city string, is_capital string, is_985 string, "
           "is_211 string, is_dfc string")


def test_union_numbers_rows_across_inputs_and_fills_missing_columns(spark):
    physics = spark.createDataFrame([("b.xlsx", 2, "物理", "1", "甲大学", "甲省", "甲市", "是", "否", "是", "是"),
                                     ("a.xlsx", 3, "物理", "2", "乙大学", "乙省", "乙市", "否", "否", "否", "否")],
                                    COLUMNS)
    history = spark.createDataFrame([("c.xlsx", 2, " 历史", "1", "甲大学", "丙省", "丙市")],
                                    "source_file string, row_no long, track_file string, "
                                    "school_code string, school_name string, province string, city string")
    rows = union_listings(physics, history).collect()
    got = sorted((r.source_file, r.source_order, r.listing_order, r.is_985) for r in rows)
    assert got == [("a.xlsx", 1, 2, "否"), ("b.xlsx", 1, 3, "否"), ("c.xlsx", 0, 1, None)]


def test_history_file_wins_and_directory_labels(spark):
    rows = [("p.xlsx", 2, "物理", "1", "甲大学", "甲省", "甲市", "是", "是", "是", "是"),
            ("h.xlsx", 9, "历史", "1", "甲大学", "乙省", "乙市", "是", "否", "是", None),
            ("h.xlsx", 3, "历史", "2", None, "丙省", "丙市", "否", "否", "否", "否")]
    listings = spark.createDataFrame(rows, COLUMNS)
    first = first_per_school(listings).collect()
    assert [(r.source_file, r.row_no) for r in first] == [("h.xlsx", 9)]
    directory = [tuple(r) for r in school_directory(listings).collect()]
    assert directory == [("甲大学", "乙省", "乙市（省会）", "211")]


def test_missing_required_columns_are_named(spark):
    df = spark.createDataFrame([("甲大学",)], "school_name string")
    with pytest.raises(ValueError, match="is_dfc"):
        require_columns(df)
