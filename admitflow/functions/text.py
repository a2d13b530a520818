"""Text clean-up expressions, all built-in (JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters. Spark's trim() removes only ASCII spaces, so
# no-break space (U+00A0), ideographic space (U+3000) and newlines need this.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")
# The same set as a regular-expression class (for engines without a trim set).
WHITESPACE_CLASS = (r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

# Bracket pairs that enclose notes in school names: ( [ （ 【 open, ) ] ） 】 close.
# A span runs from an opener to the first closer of any kind on the same line.
BRACKET_SPAN = r"[(\[（【][^)\]）】\n]*[)\]）】]"
# The same without the limit to one line.
BRACKET_SPAN_ANY_LINE = r"[(\[（【][^)\]）】]*[)\]）】]"

FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# Characters that may not appear in a file name, plus control characters.
UNSAFE_FILE_CHARS = r'[/\\:*?"<>|\p{Cc}]'


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip Unicode white space from both ends (a character-set trim, no regex)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def strip_brackets(c, span: str = BRACKET_SPAN) -> Column:
    """Remove every bracketed note, wherever it sits; nothing is trimmed."""
    return F.regexp_replace(col_of(c), span, "")


def ascii_digits(c) -> Column:
    """Map full-width digits to ASCII ones."""
    return F.translate(col_of(c), FULLWIDTH_DIGITS, ASCII_DIGITS)


def html_escape(c) -> Column:
    """Escape &, < and > for HTML text."""
    e = F.replace(col_of(c), F.lit("&"), F.lit("&amp;"))
    e = F.replace(e, F.lit("<"), F.lit("&lt;"))
    return F.replace(e, F.lit(">"), F.lit("&gt;"))


def safe_file_part(c) -> Column:
    """Trim, then drop characters that file systems reject; null becomes ''."""
    return F.coalesce(F.regexp_replace(trim_ws(c), UNSAFE_FILE_CHARS, ""), F.lit(""))
