"""Streaming tables, updated incrementally as plays and revisions arrive."""
