"""Simple linear regression (OLS with an intercept) using distributed aggregations.

A fit depends only on a few moments of the data, which Spark aggregates in parallel. Everything
else is computed on one row per fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lit, spark_partition_id, when

from playmart.functions.aggregates import alias_expressions
from playmart.functions.student_t import critical_t, two_sided_p_value
from playmart.operators.keys import drop_null_keys
from playmart.sources.scratch import pin

MIN_POINTS = 3
# An unexplained variance fraction below this is treated as floating-point error, and the fit as perfect.
_PERFECT_FIT_TOLERANCE = 1e-14


def moments(df: DataFrame, y: str, x: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's count, means, centered sums of squares and ranges, ignoring rows with a null x or y."""
    complete_cases = alias_expressions(
        x=f"if(`{y}` IS NULL, NULL, `{x}`)", y=f"if(`{x}` IS NULL, NULL, `{y}`)"
    )
    aggregates = alias_expressions(
        n="count(x)",
        mean_x="avg(x)",
        mean_y="avg(y)",
        sxx="regr_sxx(y, x)",
        syy="regr_syy(y, x)",
        sxy="regr_sxy(y, x)",
        min_x="min(x)",
        max_x="max(x)",
        y_varies="min(y) < max(y)",
    )
    return df.select(*by, *complete_cases).groupBy(*by).agg(*aggregates)


def ols_fit(df: DataFrame, y: str, x: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's moments with its ``slope``, ``intercept``, ``correlation``, ``r_squared`` and ``sse``.

    The fit columns are null with fewer than three observations, or if either column is constant. Without
    ``by``, the result always has exactly one row.
    """
    return _derive_columns(
        moments(df, y, x, by),
        {
            "slope": f"if(n >= {MIN_POINTS} AND min_x < max_x AND y_varies, try_divide(sxy, sxx), NULL)"
        },
        {
            "intercept": "mean_y - slope * mean_x",
            "correlation": "slope * sqrt(try_divide(sxx, syy))",
            "sse": f"if(syy - slope * sxy <= {_PERFECT_FIT_TOLERANCE} * syy, 0, syy - slope * sxy)",
        },
        {"r_squared": "if(sse = 0, 1, correlation * correlation)"},
    )


def ols_inference(
    df: DataFrame,
    y: str,
    x: str,
    by: Sequence[str] = (),
    confidence_level: float = 0.95,
) -> DataFrame:
    """Return each coefficient with its classical standard error, t-statistic, two-sided p-value and confidence interval.

    A perfect fit has standard errors of 0, and null t-statistics and p-values.
    """
    fit = _derive_columns(
        ols_fit(df, y, x, by),
        {"variance": "try_divide(sse, n - 2)"},
        {
            "slope_se": "sqrt(try_divide(variance, sxx))",
            "intercept_se": "sqrt(variance * (try_divide(1, n) + try_divide(mean_x * mean_x, sxx)))",
        },
        {
            f"{term}_t": f"try_divide({term}, {term}_se)"
            for term in ("slope", "intercept")
        },
    )
    dof = expr("n - 2")
    columns = []
    for term in ("slope", "intercept"):
        columns += [
            term,
            f"{term}_se",
            f"{term}_t",
            two_sided_p_value(col(f"{term}_t"), dof).alias(f"{term}_p"),
        ]
        columns += alias_expressions(
            **{
                f"{term}_ci_low": f"{term} - critical * {term}_se",
                f"{term}_ci_high": f"{term} + critical * {term}_se",
            }
        )
    return fit.withColumn("critical", critical_t(confidence_level, dof)).select(
        *by, "n", *columns, "r_squared"
    )


def ols_fitted(df: DataFrame, y: str, x: str, where: str = "true") -> DataFrame:
    """Fit a regression on the rows matching ``where``, and add ``fitted`` and ``residual`` for those rows."""
    df = pin(df)
    fit = ols_fit(df.filter(where), y, x).first()
    fitted = when(expr(where), _double(fit.intercept) + _double(fit.slope) * col(x))
    return df.withColumns({"fitted": fitted, "residual": col(y) - fitted})


def ols_summary(df: DataFrame, y: str, x: str, order_by: Sequence[str]) -> DataFrame:
    """Return one row with goodness-of-fit statistics and tests for residual normality and autocorrelation.

    ``order_by`` must be a unique key; it defines the row order for the Durbin-Watson statistic.
    All columns except ``n`` are null if the fit is undefined or perfect.
    """
    df = pin(drop_null_keys(df, x, y).select(*order_by, x, y))
    fit = ols_fit(df, y, x).first()
    slope = _double(fit.slope if fit.sse else None)
    residuals = df.withColumn(
        "residual", col(y) - _double(fit.intercept) - slope * col(x)
    )
    sums = _residual_sums(residuals, order_by).withColumns(
        {
            name: _double(fit[name] if fit.sse else None)
            for name in ("mean_x", "sxx", "syy", "r_squared")
        }
    )
    summary = _derive_columns(
        sums,
        {
            "adj_r_squared": "1 - try_divide(sse * (n - 1), syy * (n - 2))",
            "f_statistic": "try_divide(r_squared * syy * (n - 2), sse)",
            "log_likelihood": "-n / 2 * (ln(2 * pi() * try_divide(sse, n)) + 1)",
            "skew": "try_divide(sqrt(n) * cubes, pow(sse, 1.5))",
            "kurtosis": "try_divide(n * fourth_powers, sse * sse)",
            # trace(X'X) / (2 * sqrt(det(X'X))), where X is the design matrix.
            "spread": "try_divide(n + sxx + n * mean_x * mean_x, 2 * sqrt(n * sxx))",
        },
        {"jarque_bera": "n / 6 * (skew * skew + pow(kurtosis - 3, 2) / 4)"},
    )
    return with_omnibus(summary).selectExpr(
        "n",
        "adj_r_squared",
        "f_statistic",
        "log_likelihood",
        "4 - 2 * log_likelihood AS aic",
        "2 * ln(n) - 2 * log_likelihood AS bic",
        "skew",
        "kurtosis",
        "jarque_bera",
        "exp(-jarque_bera / 2) AS jarque_bera_p",
        "omnibus",
        "exp(-omnibus / 2) AS omnibus_p",
        "try_divide(squared_steps, sse) AS durbin_watson",
        "spread + sqrt(greatest(spread * spread - 1, 0)) AS condition_number",
    )


def with_omnibus(summary: DataFrame) -> DataFrame:
    """Add the ``omnibus`` normality statistic: the sum of the squared z-scores of ``skew`` and ``kurtosis``.

    Uses the transforms from D'Agostino, Belanger and D'Agostino (1990), which require ``n`` >= 8.
    """
    return _derive_columns(
        summary,
        {"m": "if(n >= 8, double(n), NULL)"},
        {
            "scaled_skew": "skew * sqrt((m + 1) * (m + 3) / (6 * (m - 2)))",
            "w2": (
                "sqrt(6 * (m * m + 27 * m - 70) * (m + 1) * (m + 3) / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) - 2) - 1"
            ),
            "kurtosis_variance": "24 * m * (m - 2) * (m - 3) / ((m + 1) * (m + 1) * (m + 3) * (m + 5))",
            "kurtosis_skew": (
                "6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9)) * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3)))"
            ),
        },
        {
            "skew_score": "asinh(scaled_skew * sqrt((w2 - 1) / 2)) / sqrt(ln(w2) / 2)",
            "scaled_kurtosis": "(kurtosis - 3 * (m - 1) / (m + 1)) / sqrt(kurtosis_variance)",
            "a": "6 + 8 / kurtosis_skew * (2 / kurtosis_skew + sqrt(1 + 4 / pow(kurtosis_skew, 2)))",
        },
        {
            "cube_root": "cbrt(try_divide(1 - 2 / a, 1 + scaled_kurtosis * sqrt(2 / (a - 4))))"
        },
        {"kurtosis_score": "(1 - 2 / (9 * a) - cube_root) / sqrt(2 / (9 * a))"},
        {"omnibus": "pow(skew_score, 2) + pow(kurtosis_score, 2)"},
    )


def expanding_window_ols(df: DataFrame, y: str, x: str, period: str) -> DataFrame:
    """For each period, fit a regression on the complete cases of all prior periods. Assumes few periods, such as years.

    Returns ``n``, ``slope`` and ``intercept``; the coefficients are null with fewer than three observations
    or a constant ``x``. Moments are aggregated per period first, then pooled.
    """
    prior_window = (
        f"OVER (ORDER BY `{period}` ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    pooled = moments(df, y, x, [period]).select(
        period,
        *alias_expressions(
            n=f"coalesce(sum(n) {prior_window}, 0)",
            sum_x=f"sum(n * mean_x) {prior_window}",
            sum_y=f"sum(n * mean_y) {prior_window}",
            sum_xx=f"sum(sxx + n * mean_x * mean_x) {prior_window}",
            sum_xy=f"sum(sxy + n * mean_x * mean_y) {prior_window}",
            x_varies=f"min(min_x) {prior_window} < max(max_x) {prior_window}",
        ),
    )
    slope = "try_divide(n * sum_xy - sum_x * sum_y, n * sum_xx - sum_x * sum_x)"
    return _derive_columns(
        pooled,
        {"slope": f"if(n >= {MIN_POINTS} AND x_varies, {slope}, NULL)"},
        {"intercept": "try_divide(sum_y - slope * sum_x, n)"},
    ).select(period, "n", "slope", "intercept")


def _derive_columns(df: DataFrame, *steps: dict[str, str]) -> DataFrame:
    """Add columns from SQL expressions in steps. Each step may reference columns from earlier steps."""
    for step in steps:
        df = df.select("*", *alias_expressions(**step))
    return df


def _double(value: float | None) -> Column:
    return lit(value).cast("double")


def _residual_sums(residuals: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Compute the residuals' power sums and the sum of squared differences between consecutive residuals.

    Residuals are range-partitioned and aggregated in parallel. The differences across partition
    boundaries are then added using only each partition's first and last residual.
    """
    partitioned_df = residuals.repartitionByRange(*order_by).withColumn(
        "range", spark_partition_id()
    )
    prev_residual = lag("residual").over(Window.partitionBy("range").orderBy(*order_by))
    sort_key = f"struct({', '.join(order_by)})"
    sum_exprs = {
        "n": "count(*)",
        "sse": "sum(pow(residual, 2))",
        "cubes": "sum(pow(residual, 3))",
        "fourth_powers": "sum(pow(residual, 4))",
    }
    partition_sums = (
        partitioned_df.withColumn("step", col("residual") - prev_residual)
        .groupBy("range")
        .agg(
            *alias_expressions(
                **sum_exprs,
                inner_steps="coalesce(sum(step * step), 0)",
                first=f"min_by(residual, {sort_key})",
                last=f"max_by(residual, {sort_key})",
            )
        )
        .selectExpr(
            "*", "coalesce(first - lag(last) OVER (ORDER BY range), 0) AS step_in"
        )
    )
    total_exprs = {name: f"sum({name})" for name in sum_exprs} | {
        "n": "coalesce(sum(n), 0)"
    }
    return partition_sums.agg(
        *alias_expressions(
            **total_exprs, squared_steps="sum(inner_steps + step_in * step_in)"
        )
    )
