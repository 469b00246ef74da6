"""Logistic regression whose fitted model is a plain SQL expression.

MLlib trains on all rows, grouped by feature values and weighted by count. Scoring needs neither feature vectors nor a
shuffle, and also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.aggregates import alias_expressions
from playmart.sources.readers import create_local_dataframe
from playmart.sources.scratch import pin

_RIDGE = 1e-4
# Log-odds are clipped to this magnitude so that a probability is never exactly 0 or 1.
_MAX_LOG_ODDS = 12
# A term this large is treated as corrupt: its square would dominate all other rows in floating-point arithmetic.
_CORRUPT_VALUE_THRESHOLD = 1e9


@dataclass(frozen=True)
class LogisticModel:
    """Models log-odds as ``intercept`` plus weighted ``terms``, which are SQL expressions over the ``features``.

    Null terms are treated as zero.
    """

    features: tuple[str, ...]
    terms: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Replace the feature columns of ``df`` with the predicted probability. NaN log-odds yield 0.5."""
        weighted_terms = [
            f"{weight!r}d * {_term_sql(term)}"
            for weight, term in zip(self.weights, self.terms)
        ]
        log_odds = f"nanvl({' + '.join([f'{self.intercept!r}d', *weighted_terms])}, 0d)"
        probability = f"1 / (1 + exp(-least(greatest({log_odds}, {-_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})))"
        return df.withColumn(output_col, expr(probability)).drop(*self.features)


def fit_logistic(
    df: DataFrame, label: str, features: Sequence[str], terms: Sequence[str]
) -> LogisticModel:
    """Fit a logistic regression for ``label``, a SQL expression yielding a boolean or a fraction between 0 and 1.

    Feature values are used as is. Only rows with an infinite or corrupt term are excluded from training. One
    even-odds observation is added as a prior, which keeps the fit defined for empty input or single-class labels.
    """
    aggregated_df = (
        df.groupBy(*features)
        .agg(
            *alias_expressions(weight="double(count(*))", label=f"avg(double({label}))")
        )
        .selectExpr(
            f"array({', '.join(map(_term_sql, terms))}) AS terms", "weight", "label"
        )
        .filter(
            f"greatest(array_max(terms), -array_min(terms)) < {_CORRUPT_VALUE_THRESHOLD}"
        )
    )
    prior_rows = [([0.0] * len(terms), 0.5, outcome) for outcome in (0.0, 1.0)]
    prior_df = create_local_dataframe(
        df.sparkSession, prior_rows, "terms array<double>, weight double, label double"
    )
    # Spark would coalesce this small aggregate into a few partitions, but every training iteration processes all of it.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    training_df = aggregated_df.union(prior_df).repartition(num_partitions)
    training_df = pin(
        training_df.select(
            array_to_vector("terms").alias("features"), "label", "weight"
        )
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=_RIDGE, tol=1e-3
    ).fit(training_df)
    return LogisticModel(
        tuple(features),
        tuple(terms),
        tuple(map(float, model.coefficients)),
        model.intercept,
    )


def _term_sql(term: str) -> str:
    return f"coalesce(double({term}), 0d)"
