"""Tests for OLS regression against known values and NumPy reference results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from playmart.analytics import queries
from playmart.definitions import load_sql_definition
from playmart.operators import regression
from tests.support import (
    records_by_key,
    make_dataframe,
    collect_records,
    settings,
    sql_records,
)

SCHEMA = "kind string, position int, x double, y double"


def make_points_df(spark, xs, ys, kind="all"):
    rows = [
        {"kind": kind, "position": position, "x": x, "y": y}
        for position, (x, y) in enumerate(zip(xs, ys))
    ]
    return make_dataframe(spark, SCHEMA, rows)


def t_tail(t, dof):
    """Compute the two-sided Student's t p-value by quadrature, substituting t = sqrt(dof) / tan(angle)."""
    nodes, weights = np.polynomial.legendre.leggauss(400)

    def integrate(upper_limit):
        return (
            upper_limit * weights @ np.sin(upper_limit * (nodes + 1) / 2) ** (dof - 1)
        )

    return integrate(math.atan2(math.sqrt(dof), abs(t))) / integrate(math.pi / 2)


def numpy_fit(source_dir):
    rows = sql_records(
        f"FROM ({load_sql_definition('early_late_points')}) WHERE in_fit ORDER BY team, season",
        source_dir,
    )
    design_matrix = np.array([[1, row["early_epa"]] for row in rows])
    y = np.array([row["late_epa"] for row in rows])
    coefficients = np.linalg.lstsq(design_matrix, y)[0]
    return design_matrix, y, coefficients, y - design_matrix @ coefficients


def test_ols_matches_hand_calculated_values(spark):
    points_df = make_points_df(
        spark, [1, 2, 3, 4, 5, 9, None], [2, 4, 5, 4, 5, None, 9]
    )
    (fit,) = collect_records(regression.ols_inference(points_df, "y", "x"))
    expected = {
        "n": 5,
        "slope": 0.6,
        "intercept": 2.2,
        "r_squared": 0.6,
        "slope_se": 0.28284,
        "slope_p": 0.12403,
    }
    assert {name: fit[name] for name in expected} == pytest.approx(expected, abs=1e-5)
    (summary,) = collect_records(
        regression.ols_summary(points_df, "y", "x", ["position"])
    )
    assert summary["durbin_watson"] == pytest.approx(2.01667, abs=1e-5)
    assert summary["omnibus"] is None


def test_early_late_regression_matches_numpy(spark, source_dir):
    design_matrix, y, coefficients, residuals = numpy_fit(source_dir)
    dof = len(y) - 2
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design_matrix.T @ design_matrix))
        * (residuals @ residuals)
        / dof
    )
    (fit,) = collect_records(queries.early_late_regression(spark, source_dir))
    assert (fit["n"], fit["r_squared"]) == pytest.approx(
        (len(y), 1 - residuals.var() / y.var())
    )
    for term, estimate, std_error in zip(
        ("intercept", "slope"), coefficients, std_errors
    ):
        assert (fit[term], fit[f"{term}_se"], fit[f"{term}_t"]) == pytest.approx(
            (estimate, std_error, estimate / std_error)
        )
        assert fit[f"{term}_p"] == pytest.approx(
            t_tail(estimate / std_error, dof), rel=1e-8, abs=0
        )
        assert fit[f"{term}_ci_low"] < estimate < fit[f"{term}_ci_high"]
        for bound in ("low", "high"):
            assert t_tail(
                (fit[f"{term}_ci_{bound}"] - estimate) / std_error, dof
            ) == pytest.approx(0.05, rel=1e-9)
    labels = (f"{fit['slope']:.3f}", f"{fit['r_squared']:.3f}", f"{fit['slope_p']:.2e}")
    assert (fit["slope_label"], fit["r_squared_label"], fit["p_label"]) == labels


def test_diagnostics_match_numpy_across_multiple_partitions(spark, source_dir):
    design_matrix, y, _, residuals = numpy_fit(source_dir)
    n, variance = len(y), residuals.var()
    skew, kurtosis = (
        np.mean(residuals**power) / variance ** (power / 2) for power in (3, 4)
    )
    log_likelihood = np.sum(
        -np.log(2 * np.pi * variance) / 2 - residuals**2 / (2 * variance)
    )
    jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
    expected = {
        "n": n,
        "adj_r_squared": 1 - variance / y.var() * (n - 1) / (n - 2),
        "f_statistic": (y.var() - variance) / variance * (n - 2),
        "log_likelihood": log_likelihood,
        "aic": 4 - 2 * log_likelihood,
        "bic": 2 * np.log(n) - 2 * log_likelihood,
        "skew": skew,
        "kurtosis": kurtosis,
        "jarque_bera": jarque_bera,
        "jarque_bera_p": np.exp(-jarque_bera / 2),
        "durbin_watson": np.sum(np.diff(residuals) ** 2) / np.sum(residuals**2),
        "condition_number": np.linalg.cond(design_matrix),
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        (summary,) = collect_records(queries.early_late_diagnostics(spark, source_dir))
    assert {name: summary[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize("n", [20, 60, 400])
def test_omnibus_statistic_is_chi_squared_for_normal_samples(spark, n):
    samples = np.random.default_rng(n).normal(size=(40_000, n))
    z_scores = (samples - samples.mean(axis=1, keepdims=True)) / samples.std(
        axis=1, keepdims=True
    )
    moments = pa.table(
        {
            "n": np.full(len(samples), n),
            "skew": np.mean(z_scores**3, axis=1),
            "kurtosis": np.mean(z_scores**4, axis=1),
        }
    )
    omnibus_df = regression.with_omnibus(spark.createDataFrame(moments).repartition(4))
    mean, rejection_rate = omnibus_df.selectExpr(
        "avg(omnibus)", "avg(int(exp(-omnibus / 2) < 0.05))"
    ).first()
    assert mean == pytest.approx(2, abs=0.05)
    assert rejection_rate == pytest.approx(0.05, abs=0.01)


def test_undefined_statistics_are_null_for_degenerate_and_perfect_fits(spark):
    cases = {
        "two points": ([1, 2], [1, 3]),
        "constant x": ([0.1] * 7, range(7)),
        "constant y": (range(7), [0.1] * 7),
        "perfect": (
            [0.1, 0.2, 0.7, 1.3],
            [0.3 * x + 0.1 for x in (0.1, 0.2, 0.7, 1.3)],
        ),
    }
    points_df = make_dataframe(spark, SCHEMA, [])
    for kind, (xs, ys) in cases.items():
        points_df = points_df.union(make_points_df(spark, xs, ys, kind))
    fits = records_by_key(
        regression.ols_inference(points_df, "y", "x", ["kind"]), "kind"
    )

    perfect_fit = fits.pop("perfect")
    assert (
        perfect_fit["slope"],
        perfect_fit["slope_ci_low"],
        perfect_fit["slope_se"],
        perfect_fit["r_squared"],
    ) == pytest.approx((0.3, 0.3, 0, 1))
    assert {name for name, value in perfect_fit.items() if value is None} == {
        "slope_t",
        "slope_p",
        "intercept_t",
        "intercept_p",
    }
    for fit in fits.values():
        assert {name for name, value in fit.items() if value is not None} == {
            "kind",
            "n",
        }

    (summary,) = collect_records(
        regression.ols_summary(
            points_df.filter("kind = 'perfect'"), "y", "x", ["position"]
        )
    )
    assert {name: value for name, value in summary.items() if value is not None} == {
        "n": 4
    }


@pytest.mark.parametrize(
    "job", [queries.early_late_regression, queries.early_late_diagnostics]
)
def test_empty_input_returns_single_row(spark, empty_dir, job):
    (row,) = collect_records(job(spark, empty_dir))
    assert {name: value for name, value in row.items() if value is not None} == {"n": 0}
