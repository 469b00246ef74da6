"""Logarithmic bucketing for values of unknown scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log2, rint, signum, when

# Large enough that log2(x) + offset is positive for every positive double.
_EXPONENT_OFFSET = 1100


def log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``.

    Each doubling spans ``buckets_per_doubling`` buckets at any magnitude, so no data scan is needed
    to choose boundaries. Nulls are preserved.
    """
    bucket = signum(value) * rint(
        buckets_per_doubling * (log2(F.abs(value)) + _EXPONENT_OFFSET)
    )
    return when(value == 0, 0.0).otherwise(bucket)
