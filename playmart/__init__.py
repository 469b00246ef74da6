"""Playmart: a play-by-play football warehouse and its analyses, built on PySpark."""

__version__ = "0.1.0"
