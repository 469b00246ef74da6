"""Evaluation of predicted probabilities against observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.functions.aggregates import alias_expressions
from playmart.operators.keys import drop_null_keys

# Last week included in the training set. Later weeks are held out as the test set.
LAST_TRAINING_WEEK = 9

CALIBRATION_BINS = 10


def over_expected(predictions: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Compare the actual and expected rates of ``label_col`` by season and ``group_col``.

    ``z_score`` is the sum of residuals divided by its standard deviation under the model, which
    distinguishes a real effect from small-sample noise. Rates cover the ``scored_plays``, which have
    both a label and a probability. Both must be null in all other rows.
    """
    residual_expr = f"int({label_col}) - probability"
    agg_exprs = _build_rate_aggregates(label_col) | {
        "scored_plays": f"count({residual_expr})",
        "over_expected": f"avg({residual_expr})",
        "z_score": f"sum({residual_expr}) / sqrt(sum(probability * (1 - probability)))",
    }
    return (
        drop_null_keys(predictions, group_col)
        .groupBy("season", group_col)
        .agg(*alias_expressions(**agg_exprs))
    )


def compute_calibration(
    predictions: DataFrame, label_col: str, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Aggregate test plays by probability bin. Actual and expected rates match in a well-calibrated model."""
    agg_exprs = _build_rate_aggregates(label_col) | {
        "log_loss": f"-avg(ln(if({label_col}, probability, 1 - probability)))"
    }
    bin_columns = alias_expressions(
        from_probability=f"floor(probability * {num_bins}) / {num_bins}"
    )
    return (
        predictions.filter("is_test")
        .groupBy(*bin_columns)
        .agg(*alias_expressions(**agg_exprs))
    )


def _build_rate_aggregates(label_col: str) -> dict[str, str]:
    return {
        "plays": "count(*)",
        "actual_rate": f"avg(int({label_col}))",
        "expected_rate": "avg(probability)",
    }
