"""Subject-track labels.

Three label families exist:

* request and pool labels (``track`` of applicants and pool rows): trimmed,
  compared ignoring case, with several aliases per track;
* cutoff and rank-sheet labels: trimmed, exact, old (理科/文科) and new (物理/历史)
  names, so a sheet of 2020 and one of 2021 share a track;
* plan labels (``track_label`` of plan lines): a line belongs to every track
  whose name its label contains, so 物理或历史 belongs to both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitflow.functions.text import col_of, trim_ws

PHYSICS = "physics"
HISTORY = "history"

# Request and pool aliases, compared after trimming and lower-casing.
REQUEST_PHYSICS_LABELS = ("物理", "物理类", "首选物理", "理", "理科", "physics")
REQUEST_HISTORY_LABELS = ("历史", "历史类", "首选历史", "文", "文科", "history")

# Cutoff and sheet aliases, compared after trimming.
SHEET_PHYSICS_LABELS = ("理科", "理", "物理")
SHEET_HISTORY_LABELS = ("文科", "文", "历史")

# Substrings that place a plan line in a track.
PLAN_TRACK_MARKERS = (("物理", PHYSICS), ("历史", HISTORY))


def request_track(c) -> Column:
    """'physics', 'history' or null (invalid) for a request or pool label."""
    t = F.lower(trim_ws(c))
    return (F.when(t.isin(*REQUEST_PHYSICS_LABELS), F.lit(PHYSICS))
            .when(t.isin(*REQUEST_HISTORY_LABELS), F.lit(HISTORY)))


def sheet_track(c) -> Column:
    """'physics', 'history' or null for a cutoff or rank-sheet label."""
    t = trim_ws(c)
    return (F.when(t.isin(*SHEET_PHYSICS_LABELS), F.lit(PHYSICS))
            .when(t.isin(*SHEET_HISTORY_LABELS), F.lit(HISTORY)))


def plan_tracks(c) -> Column:
    """Array of the tracks a plan label names: both, one or none."""
    label = col_of(c)
    parts = [F.when(label.contains(marker), F.lit(track)) for marker, track in PLAN_TRACK_MARKERS]
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def validate_track(label: str) -> str:
    """Normalise one request label given as a Python value; raise if invalid."""
    t = (label or "").strip().lower()
    if t in REQUEST_PHYSICS_LABELS:
        return PHYSICS
    if t in REQUEST_HISTORY_LABELS:
        return HISTORY
    raise ValueError(f"unknown track label: {label!r}")
