"""Reference SQL (DuckDB dialect) stating what queries return, for tests.

Modules that define queries keep SQL constants beside their code in a sibling
``*_sql.py`` module, each exposing ``QUERIES`` (query name -> SQL over the
input tables as views). The fragments below state the shared rules once:
white-space trimming, track labels, rank text and bracket removal.
"""

from __future__ import annotations

import importlib

from admitflow.functions.text import BRACKET_SPAN, WHITESPACE_CLASS
from admitflow.functions.tracks import (REQUEST_HISTORY_LABELS, REQUEST_PHYSICS_LABELS,
                                        SHEET_HISTORY_LABELS, SHEET_PHYSICS_LABELS)

SQL_MODULES = (
    "admitflow.operators.directory_sql",
    "admitflow.operators.plan_lines_sql",
    "admitflow.operators.pool_sql",
    "admitflow.operators.cohort_sql",
    "admitflow.operators.sheets_sql",
    "admitflow.operators.score_pages_sql",
)


def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$', '', 'g')"


def request_track_sql(x: str) -> str:
    t = f"lower({trim_sql(x)})"
    return (f"(CASE WHEN {t} IN ({_quoted(REQUEST_PHYSICS_LABELS)}) THEN 'physics' "
            f"WHEN {t} IN ({_quoted(REQUEST_HISTORY_LABELS)}) THEN 'history' END)")


def sheet_track_sql(x: str) -> str:
    t = trim_sql(x)
    return (f"(CASE WHEN {t} IN ({_quoted(SHEET_PHYSICS_LABELS)}) THEN 'physics' "
            f"WHEN {t} IN ({_quoted(SHEET_HISTORY_LABELS)}) THEN 'history' END)")


def coerce_rank_sql(x: str) -> str:
    t = trim_sql(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END)")


def strip_brackets_sql(x: str) -> str:
    return f"regexp_replace({x}, '{BRACKET_SPAN}', '', 'g')"


def reference_queries() -> dict[str, str]:
    found: dict[str, str] = {}
    for name in SQL_MODULES:
        module = importlib.import_module(name)
        found.update(getattr(module, "QUERIES", {}))
    return found
