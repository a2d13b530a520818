"""Display labels built from plan, listing and request columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitflow.functions.text import col_of, safe_file_part

YES = "是"
CAPITAL_SUFFIX = "（省会）"
# Tier tags in output order, each paired with the flag column that grants it.
TIER_TAGS = (("985", "is_985"), ("211", "is_211"), ("双一流", "is_dfc"))
EXPORT_PREFIX = "志愿"


def fee_label(tuition="tuition", years="years") -> Column:
    """'5000（4年）' from tuition and years as stored; null when either is null."""
    return F.concat(col_of(tuition), F.lit("（"), col_of(years), F.lit("年）"))


def city_label(city="city", is_capital="is_capital") -> Column:
    """City, with （省会） appended when the capital flag is exactly 是."""
    return (F.when(col_of(is_capital) == YES, F.concat(col_of(city), F.lit(CAPITAL_SUFFIX)))
            .otherwise(col_of(city)))


def tier_tags() -> Column:
    """Comma-joined tiers whose flag is exactly 是; '' when none."""
    return F.concat_ws(",", *[F.when(F.col(flag) == YES, F.lit(tag)) for tag, flag in TIER_TAGS])


def export_file_name(exam_year="exam_year", track="track", student_name="student_name",
                     ids=("student_id", "request_id"), suffix=".xlsx") -> Column:
    """志愿<year>-<track>-<name>-<student_id>-<request_id>.xlsx, safe as a file name.

    ``track`` must already be normalised; null is written as 'invalid'. The ids
    keep names apart when students share a name or ask more than once.
    """
    return F.concat(
        F.lit(EXPORT_PREFIX), col_of(exam_year).cast("string"), F.lit("-"),
        F.coalesce(col_of(track), F.lit("invalid")), F.lit("-"),
        safe_file_part(student_name),
        *[part for i in ids for part in (F.lit("-"), col_of(i).cast("string"))],
        F.lit(suffix))
