"""Cutoff forecasts, elective coverage and the columns that stored files lack."""

import math
import os
from itertools import combinations

from pyspark.sql import functions as F

from admitflow.operators import forecast as fc
from admitflow.operators.plan_lines import SECOND_SUBJECTS, elective_coverage
from admitflow.schemas import SCHEMAS, read_table
from admitflow.sources.stored_columns import lacking_columns, stored_columns


def by_case(df):
    return {tuple(r)[:5]: r for r in df.collect()}


def test_forecasts_beat_carrying_the_latest_rank(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    found = fc.forecast_cutoff_ranks(read_table(spark, root, "cutoff_rows"), read_table(spark, root, "rank_sheets")).cache()
    tested = found.where("actual_rank IS NOT NULL AND years >= 2")
    error = lambda rank: tested.select(F.median(F.abs(F.col(rank) / F.col("actual_rank") - 1))).first()[0]
    assert error("forecast_rank") <= 0.95 * error("carried_rank")
    assert found.where("forecast_rank IS NULL OR forecast_rank <= 0").isEmpty()
    years = {r.exam_year: r for r in fc.forecast_backtest(found).collect()}
    assert sorted(years) == [2021, 2022, 2023]
    assert sum(r.programmes for r in years.values()) == tested.count()


def test_later_cutoffs_change_no_forecast(spark, small):
    cutoffs, sheets = (read_table(spark, small, t) for t in ("cutoff_rows", "rank_sheets"))
    changed = cutoffs.withColumn("cutoff_score", F.when(F.col("exam_year") >= 2022, 150 + F.col("cutoff_score") % 400)
                                 .otherwise(F.col("cutoff_score")))
    before, after = (by_case(fc.forecast_cutoff_ranks(c, sheets).where("exam_year <= 2022").orderBy("exam_year"))
                     for c in (cutoffs, changed))
    assert before and before.keys() == after.keys()
    assert all(math.isclose(r.forecast_rank, after[k].forecast_rank) for k, r in before.items())


def test_forecast_of_single_programmes(spark):
    """Made-up sheets of 1,000 candidates (2,000 in 2022), one on each score."""
    sheets = [("r", y, "物理", s, 1 if y < 2022 else 2, None) for y in (2019, 2020, 2022) for s in range(1, 1001)]
    cutoffs = [("r", 2019, "物理", "a", "m", 901), ("r", 2020, "物理", "a", "m", 961), ("r", 2022, "物理", "a", "m", 951),
               ("r", 2022, "物理", "b", "m", 951), ("r", 2019, "物理", None, "m", 901), ("r", 2019, "物理", "c", "m", 1001)]
    got = fc.forecast_cutoff_ranks(spark.createDataFrame(cutoffs, SCHEMAS["cutoff_rows"]),
                                   spark.createDataFrame(sheets, SCHEMAS["rank_sheets"])).collect()
    assert sorted((r.school_name, r.exam_year, round(r.forecast_rank, 6), r.actual_rank, r.years, r.carried_rank)
                  for r in got) == [("a", 2020, 100.0, 40, 1, 100.0), ("a", 2022, round(2000 * math.sqrt(0.1 * 0.04), 6), 100, 2, 80.0)]


def test_elective_coverage_by_hand(spark):
    asked = ["不限", " 化学　", "化学和生物", "化学或生物", "思想政治和地理", "化学和生物和地理", "化学或生物或地理", "化学和物理", "化学，生物", "", None,
             "化学和生物或地理"]
    rows = [{"plan_row_id": i, "region": "r", "exam_year": 2024, "plan_kind": "非定向", "batch": "本科批", "track_label": "物理",
             "elective": e, "seats": 1 << i if i else None} for i, e in enumerate(asked)]
    rows.append(rows[0] | {"track_label": "历史", "elective": "其他", "seats": 5})
    rows.append(rows[0] | {"plan_kind": "定向"})
    blank = dict.fromkeys(SCHEMAS["plan_rows"].fieldNames())
    got = elective_coverage(spark.createDataFrame([blank | r for r in rows], SCHEMAS["plan_rows"])).collect()
    # Which of the conditions above are open to each pair, by their place in the list.
    opened = {("化学", "生物"): [0, 1, 2, 3, 6], ("化学", "思想政治"): [0, 1, 3, 6], ("化学", "地理"): [0, 1, 3, 6],
              ("生物", "思想政治"): [0, 3, 6], ("生物", "地理"): [0, 3, 6], ("思想政治", "地理"): [0, 4, 6]}
    assert list(opened) == list(combinations(SECOND_SUBJECTS, 2))
    want = {("physics", *pair): (len(i), sum(1 << n for n in i if n), len(i) / len(asked)) for pair, i in opened.items()}
    want |= {("history", *pair): (0, 0, 0.0) for pair in opened}
    assert {(r.track, r.subject_a, r.subject_b): (r.open_lines, r.open_seats, r.open_share) for r in got} == want


def test_lacking_columns_go_by_each_file(spark, tmp_path):
    for name, columns in {"one": "id AS a, id AS b", "two": "id AS a, NULL AS c", "three": "id AS a, id AS b, id AS c, id AS D"}.items():
        spark.range(3).selectExpr(*columns.split(", ")).coalesce(1).write.parquet(str(tmp_path / name))
    files = stored_columns(spark, str(tmp_path))
    got = lacking_columns(files, ["a", "b", "c", "d"]).collect()
    assert sorted((r.path.split("/")[-2], r.column_name, r.in_no_file) for r in got) == [
        ("one", "c", False), ("one", "d", True), ("three", "d", True), ("two", "b", False), ("two", "d", True)]
