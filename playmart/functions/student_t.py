"""Student's t distribution functions, which Spark SQL does not provide.

Both functions are intended for regression summaries (one row per fit), not row-level data. They call the
incomplete beta function from Apache Commons Math, which ships with Spark, so they need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, java_method, lit, sequence, when

_BETA = "org.apache.commons.math3.special.Beta"
# Bit range of the binary search for a critical value: from 2^30 down to 2^-54.
_HIGHEST_BIT, _LOWEST_BIT = 30, -54


def two_sided_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value for a t statistic.

    The tail probability is computed directly rather than as 1 - CDF, which preserves
    relative accuracy down to 1e-300.
    """
    dof = degrees_of_freedom.cast("double")
    p_value = java_method(
        lit(_BETA), lit("regularizedBeta"), dof / (dof + t * t), dof / 2, lit(0.5)
    )
    return when(t.isNotNull() & (dof > 0), p_value.cast("double"))


def critical_t(confidence_level: float, degrees_of_freedom: Column) -> Column:
    """Return the two-sided critical t value for ``confidence_level``, using a bit-by-bit binary search."""

    def search_step(acc: Column, exponent: Column) -> Column:
        candidate = acc + F.pow(lit(2.0), exponent)
        return when(
            two_sided_p_value(candidate, degrees_of_freedom) >= 1 - confidence_level,
            candidate,
        ).otherwise(acc)

    exponents = sequence(lit(_HIGHEST_BIT), lit(_LOWEST_BIT))
    return when(degrees_of_freedom > 0, aggregate(exponents, lit(0.0), search_step))
