"""Data quality checks that gate a build, and audits for diagnosing data issues."""
