"""Readers: declared tables, datasets by path, saved pages, workbooks."""
