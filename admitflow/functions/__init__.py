"""Column expressions shared by the operators."""

from admitflow.functions.labels import city_label, export_file_name, fee_label, tier_tags
from admitflow.functions.numbers import coerce_rank
from admitflow.functions.text import html_escape, strip_brackets, trim_ws
from admitflow.functions.tracks import plan_tracks, request_track, sheet_track

__all__ = [
    "city_label", "export_file_name", "fee_label", "tier_tags", "coerce_rank",
    "html_escape", "strip_brackets", "trim_ws", "plan_tracks", "request_track", "sheet_track",
]
