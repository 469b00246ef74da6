"""Column expressions: aggregates, dates, display formats and distributions."""
