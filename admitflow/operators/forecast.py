"""Forecast of the rank at which a programme will close, from its earlier years.

Ranks of different years compare as shares of that year's candidates. The
forecast starts from the mean logarithm of a programme's earlier shares and
moves towards its latest one by a weight that suited the years before best: 0
where years only scatter, 1 where each year carries on from the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.operators.sheets import sheet_totals, yearly_cutoffs
from admitflow.sinks.tables import stored_once

PROGRAMME = ("region", "track", "school_name", "major_name")


def _cases(cutoffs: DataFrame, sheets: DataFrame) -> DataFrame:
    """Programmes and exam years to forecast, with what was known before each year.

    ``mean`` and ``latest`` are logarithms of shares, ``carried`` is the latest
    rank scaled to this year's candidates, ``years`` counts the known years.
    """
    totals = sheet_totals(sheets)
    known = (yearly_cutoffs(cutoffs.dropna(subset=["school_name", "major_name"]), sheets)
             .where(F.col("score_rank") > 0).join(totals, ["region", "track", "exam_year"]))
    # A programme has one known rank a year, so its history stays short.
    history = known.groupBy(*PROGRAMME).agg(F.collect_list(F.struct(
        "exam_year", F.log(F.col("score_rank") / F.col("total")).alias("share"), "score_rank", "total")).alias("history"))
    years = totals.select("region", "track", "exam_year", F.greatest("total", F.lit(1)).alias("candidates"))
    earlier = F.filter("history", lambda h: h["exam_year"] < F.col("exam_year"))
    total_share = F.aggregate("earlier", F.lit(0.0), lambda s, h: s + h["share"])
    return (history.join(years, ["region", "track"]).withColumn("earlier", earlier).where(F.size("earlier") > 0)
            .withColumn("last", F.array_max("earlier"))
            .select(*PROGRAMME, "exam_year", "candidates", F.size("earlier").alias("years"),
                    (total_share / F.size("earlier")).alias("mean"), F.col("last.share").alias("latest"),
                    (F.col("last.score_rank") * F.col("candidates") / F.col("last.total")).alias("carried"),
                    F.get(F.filter("history", lambda h: h["exam_year"] == F.col("exam_year")), F.lit(0))["score_rank"]
                    .alias("actual_rank")))


def forecast_cutoff_ranks(cutoffs: DataFrame, sheets: DataFrame) -> DataFrame:
    """One row per programme and exam year with an earlier known rank and a sheet of candidates.

    Has region, track, school_name, major_name, exam_year, forecast_rank,
    actual_rank (null where not known), years (how many earlier ones) and
    carried_rank, the latest rank scaled to the year's candidates. No cutoff of
    the year itself or later has any part in a forecast.
    """
    cases = stored_once(_cases(cutoffs, sheets), "forecast-cases")
    moved = F.col("latest") - F.col("mean")
    missed = F.log(F.col("actual_rank") / F.col("candidates")) - F.col("mean")
    # One row a year: how far the latest share led the right way, in all years before.
    before = Window.orderBy("exam_year").rowsBetween(Window.unboundedPreceding, -1)
    weights = (cases.groupBy("exam_year")
               .agg(F.sum(moved * missed).alias("led"),
                    F.sum(F.when(F.col("actual_rank").isNotNull(), moved * moved)).alias("moved"))
               .select("exam_year", F.try_divide(F.sum("led").over(before), F.sum("moved").over(before)).alias("weight")))
    weight = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce("weight", F.lit(0.0))))
    return (cases.join(F.broadcast(weights), "exam_year")
            .select(*PROGRAMME, "exam_year", (F.col("candidates") * F.exp(F.col("mean") + weight * moved)).alias("forecast_rank"),
                    "actual_rank", "years", F.col("carried").alias("carried_rank")))


def forecast_backtest(forecasts: DataFrame) -> DataFrame:
    """Per exam year: programmes with two or more earlier years and a known outcome, and median errors.

    ``forecast_error`` and ``carried_error`` are medians of the relative error
    of the forecast and of simply carrying the latest rank forward.
    """
    def error(rank: str) -> F.Column:
        return F.median(F.abs(F.col(rank) / F.col("actual_rank") - 1))

    return (forecasts.where(F.col("actual_rank").isNotNull() & (F.col("years") >= 2)).groupBy("exam_year")
            .agg(F.count(F.lit(1)).alias("programmes"), error("forecast_rank").alias("forecast_error"),
                 error("carried_rank").alias("carried_error")))
