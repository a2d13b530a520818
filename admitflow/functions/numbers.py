"""Number parsing from text, with a strict grammar instead of permissive casts.

``try_cast`` accepts 'NaN', 'inf' and '50000d'; the grammar below does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitflow.functions.text import ascii_digits, col_of, trim_ws

# Optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A score label: an integer, or an integer followed by 及以上 ("and above").
OPEN_TOP_SUFFIX = "及以上"
SCORE_LABEL_PATTERN = rf"^[+-]?[0-9]+({OPEN_TOP_SUFFIX})?$"


def coerce_rank(c) -> Column:
    """Rank text to double; anything outside the decimal grammar becomes null."""
    t = trim_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def count_text_ok(c) -> Column:
    """A count cell is fine when null, blank, or an integer of 64 bits (full-width digits allowed)."""
    t = ascii_digits(c)
    return t.isNull() | (t == "") | (t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull())


def count_value(c) -> Column:
    """A count cell as bigint: null or blank is 0. Call only on cells passing ``count_text_ok``."""
    t = ascii_digits(c)
    return F.when(t.isNull() | (t == ""), F.lit(0).cast("bigint")).otherwise(t.try_cast("bigint"))


def score_label_ok(c) -> Column:
    fits = score_label_value(c).isNotNull()
    return F.coalesce(ascii_digits(c).rlike(SCORE_LABEL_PATTERN), F.lit(False)) & fits


def score_label_value(c) -> Column:
    """'690及以上' gives 690; a plain integer label gives itself."""
    return F.substring_index(ascii_digits(c), OPEN_TOP_SUFFIX, 1).try_cast("bigint")
