"""Streaming jobs and incrementally merged tables."""
